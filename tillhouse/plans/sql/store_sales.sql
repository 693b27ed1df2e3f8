-- The rows of the store sales fact, with the ids, date and time of each sale beside its keys.
SELECT DISTINCT ON (transaction_id, line_id)
    strftime(transaction_date, '%Y%m%d')::INT AS date_key,
    customer_key, product_key, store_key, register_key, employee_key, promotion_key,
    transaction_id AS transaction_number, line_id AS transaction_line_no,
    quantity, unit_price, sales_amount AS gross_sales_amount, discount_amount, net_sales_amount,
    customer_id, product_id, header.store_id, employee_id, promotion_id,
    transaction_time AS sale_time, transaction_date AS sale_date, date_trunc('month', transaction_date)::DATE AS month
FROM silver_transaction_items
JOIN silver_pos_transactions header USING (transaction_id)
JOIN gold_dim_customer USING (customer_id)
JOIN gold_dim_product USING (product_id)
JOIN gold_dim_store USING (store_id)
JOIN gold_dim_register USING (register_id)
JOIN gold_dim_employee USING (employee_id)
JOIN gold_dim_promotion USING (promotion_id)
ORDER BY extract_date DESC, product_id, promotion_id, quantity, unit_price
