WITH months AS (
    SELECT provider_id, date_trunc('month', order_date)::DATE AS month, coalesce(name, 'Unknown') AS provider_name,
        count(*) AS deliveries, count(*) FILTER (delivery_status = 'Failed') AS failed,
        count(*) - count(total_delivery_days) AS undated, avg(on_time_flag) AS on_time_share,
        avg(total_delivery_days) AS average_days, list(total_delivery_days ORDER BY total_delivery_days) AS days
    FROM silver_deliveries
    JOIN silver_online_orders USING (order_id)
    LEFT JOIN silver_lookups ON table_name = 'delivery_providers' AND lookup_id = provider_id
    GROUP BY ALL
)
SELECT * EXCLUDE (days), days[(deliveries - undated + 1) // 2] AS median_days,
    days[(9 * (deliveries - undated) + 9) // 10] AS p90_days
FROM months
