-- The fact built from scratch three times, each time from the headers and lines that have arrived by then.
WITH batches(batch_no, arrived_before) AS (
    VALUES (1, DATE '2024-07-01'), (2, DATE '2024-12-01'), (3, DATE 'infinity')
),
headers AS (
    SELECT DISTINCT ON (batch_no, transaction_id) * EXCLUDE (extract_date), read_time(transaction_time) AS sale_time
    FROM (SELECT * REPLACE (upper_trimmed(transaction_id) AS transaction_id) FROM pos_transactions)
    JOIN batches ON extract_date < arrived_before
    ORDER BY extract_date DESC, store_id, register_id, employee_id, customer_id, transaction_time
),
fact AS (
    SELECT DISTINCT ON (batch_no, transaction_id, line_id) *
    FROM silver_transaction_items
    JOIN headers USING (transaction_id)
    SEMI JOIN gold_dim_customer USING (customer_id)
    SEMI JOIN gold_dim_product USING (product_id)
    SEMI JOIN gold_dim_store USING (store_id)
    SEMI JOIN gold_dim_register USING (register_id)
    SEMI JOIN gold_dim_employee USING (employee_id)
    SEMI JOIN gold_dim_promotion USING (promotion_id)
    WHERE extract_date < arrived_before AND sale_time IS NOT NULL
    ORDER BY extract_date DESC, product_id, promotion_id, quantity, unit_price
)
SELECT batch_no, strftime(sale_time, '%Y%m%d')::INT AS date_key, count(*) AS lines,
    count(DISTINCT transaction_id) AS transactions, sum(quantity)::BIGINT AS quantity,
    sum(net_sales_amount)::DECIMAL(22, 2) AS net_amount
FROM fact
GROUP BY ALL
