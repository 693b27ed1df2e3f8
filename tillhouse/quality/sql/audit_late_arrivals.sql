WITH arrivals(source_name, time_text, extract_date) AS (
    SELECT 'pos_transactions', transaction_time, extract_date FROM pos_transactions
    UNION ALL SELECT 'online_orders', order_time, extract_date FROM online_orders
    UNION ALL SELECT 'payments', payment_time, extract_date FROM bronze_payments
    UNION ALL SELECT 'inventory', last_updated, extract_date FROM bronze_inventory
),
lags AS (SELECT *, extract_date - read_time(time_text)::DATE AS lag_days FROM arrivals)
SELECT source_name, date_trunc('month', extract_date)::DATE AS extract_month,
    CASE WHEN time_text IS NULL THEN 'missing' WHEN lag_days IS NULL THEN 'unreadable' WHEN lag_days < 0 THEN 'future'
        WHEN lag_days < 2 THEN 'on_time' WHEN lag_days < 8 THEN 'week' WHEN lag_days < 31 THEN 'month'
        ELSE 'older' END AS lag_class,
    count(*) AS row_count, max(lag_days)::INT AS max_lag_days
FROM lags
GROUP BY ALL
