SELECT order_id, customer_id, warehouse_id, order_time, order_time::DATE AS order_date,
    CASE upper_trimmed(order_status) WHEN 'DELIVERED' THEN 'Delivered' WHEN 'PENDING' THEN 'Pending'
        WHEN 'SHIPPED' THEN 'Shipped' WHEN 'CANCELLED' THEN 'Cancelled' WHEN 'CANCELED' THEN 'Cancelled'
        ELSE trim(order_status, ' ') END AS order_status,
    coalesce(order_total, 0)::DECIMAL(10, 2) AS order_total
FROM current_online_orders
WHERE customer_id IS NOT NULL AND warehouse_id IS NOT NULL AND order_status IS NOT NULL
