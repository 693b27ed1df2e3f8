WITH latest AS (
    SELECT DISTINCT ON (transaction_id) *
    FROM (SELECT * REPLACE (upper_trimmed(transaction_id) AS transaction_id) FROM pos_transactions)
    WHERE transaction_id IS NOT NULL
    ORDER BY extract_date DESC, store_id, register_id, employee_id, customer_id, transaction_time
)
SELECT * EXCLUDE (extract_date) REPLACE (read_time(transaction_time) AS transaction_time)
FROM latest
WHERE read_time(transaction_time) IS NOT NULL
