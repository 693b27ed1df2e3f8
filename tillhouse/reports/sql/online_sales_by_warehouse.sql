SELECT warehouse_id, month, warehouse_name, count(DISTINCT order_number) AS orders,
    sum(net_sales_amount)::DECIMAL(22, 2) AS net_amount,
    sum(if(order_status = 'Delivered', net_sales_amount, 0))::DECIMAL(22, 2) AS delivered_amount,
    sum(if(order_status = 'Shipped', net_sales_amount, 0))::DECIMAL(22, 2) AS shipped_amount,
    sum(if(order_status = 'Pending', net_sales_amount, 0))::DECIMAL(22, 2) AS pending_amount,
    sum(if(order_status = 'Cancelled', net_sales_amount, 0))::DECIMAL(22, 2) AS cancelled_amount,
    (net_amount - delivered_amount - shipped_amount - pending_amount - cancelled_amount)::DECIMAL(22, 2)
        AS other_amount,
    count(DISTINCT order_number) FILTER (order_status = 'Cancelled') / count(DISTINCT order_number) AS cancelled_share
FROM online_sales JOIN gold_dim_warehouse USING (warehouse_id)
GROUP BY warehouse_id, month, warehouse_name
