SELECT *, transaction_time::DATE AS transaction_date
FROM current_pos_transactions
WHERE store_id IS NOT NULL
