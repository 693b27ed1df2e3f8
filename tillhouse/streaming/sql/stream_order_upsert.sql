SELECT *
FROM silver_online_orders
