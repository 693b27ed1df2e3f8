WITH typed AS (
    SELECT delivery_id, order_id, provider_id,
        read_time(ship_date) AS ship_date, read_time(delivery_date) AS delivery_date,
        CASE upper_trimmed(delivery_status) WHEN 'DELIVERED' THEN 'Delivered' WHEN 'PENDING' THEN 'Pending'
            WHEN 'FAILED' THEN 'Failed' ELSE trim(delivery_status, ' ') END AS delivery_status
    FROM bronze_deliveries
    WHERE COLUMNS('_id$') IS NOT NULL
)
SELECT typed.*, (ship_date::DATE - order_date)::INT AS days_to_ship,
    (delivery_date::DATE - ship_date::DATE)::INT AS days_to_deliver,
    (delivery_date::DATE - order_date)::INT AS total_delivery_days,
    coalesce(total_delivery_days <= 7, false)::INT AS on_time_flag
FROM typed LEFT JOIN silver_online_orders USING (order_id)
