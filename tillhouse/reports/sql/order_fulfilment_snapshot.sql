SELECT order_id, order_time, order_status, min(payment_time) AS first_payment_time,
    count(DISTINCT delivery_id) AS shipments, min(ship_date) AS first_ship_time,
    max(delivery_date) FILTER (delivery_status = 'Delivered') AS delivered_time,
    (delivered_time::DATE - order_time::DATE)::INT AS days_to_delivery,
    CASE WHEN delivered_time IS NOT NULL THEN 'delivered' WHEN first_ship_time IS NOT NULL THEN 'shipped'
        WHEN first_payment_time IS NOT NULL THEN 'paid' ELSE 'ordered' END AS stage
FROM silver_online_orders LEFT JOIN silver_payments USING (order_id) LEFT JOIN silver_deliveries USING (order_id)
GROUP BY order_id, order_time, order_status
