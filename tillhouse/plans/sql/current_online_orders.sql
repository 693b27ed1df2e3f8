WITH latest AS (
    SELECT DISTINCT ON (order_id) *
    FROM online_orders
    WHERE order_id IS NOT NULL
    ORDER BY extract_date DESC, customer_id, warehouse_id, order_time, order_status, order_total
)
SELECT * REPLACE (read_time(order_time) AS order_time)
FROM latest
WHERE read_time(order_time) IS NOT NULL
