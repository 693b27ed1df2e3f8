WITH headers AS (
    SELECT store_id, upper_trimmed(transaction_id) AS receipt, read_time(transaction_time) AS moment
    FROM pos_transactions
)
SELECT store_id, date_trunc('hour', moment) AS hour_start, count(DISTINCT receipt) AS transactions,
    min(moment) AS first_time, max(moment) AS last_time
FROM headers
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
