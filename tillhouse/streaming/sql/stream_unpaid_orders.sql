WITH placed AS (
    SELECT DISTINCT order_id, read_time(order_time) AS order_time
    FROM online_orders
),
paid AS (SELECT order_id, read_time(payment_time) AS payment_time FROM stream_csv_ingest WHERE payment_amount > 0)
SELECT *, order_time + INTERVAL 24 HOURS AS deadline
FROM placed
WHERE order_id IS NOT NULL AND order_time IS NOT NULL AND NOT EXISTS (
    FROM paid
    WHERE paid.order_id = placed.order_id AND payment_time BETWEEN order_time AND order_time + INTERVAL 24 HOURS
)
