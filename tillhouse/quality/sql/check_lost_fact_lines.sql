WITH headers AS (
    SELECT 'store' AS channel, transaction_id AS receipt_number, * FROM silver_pos_transactions
    UNION ALL BY NAME
    SELECT 'online' AS channel, order_id::VARCHAR AS receipt_number, * FROM silver_online_orders
),
judged AS (
    SELECT silver_lines.*, CASE
        WHEN headers.receipt_number IS NULL THEN 'no_header'
        WHEN headers.customer_id IS NULL THEN 'anonymous'
        WHEN customer_key IS NULL THEN 'no_customer'
        WHEN product_key IS NULL THEN 'no_product'
        WHEN channel = 'store' AND store_key IS NULL THEN 'no_store'
        WHEN channel = 'store' AND register_key IS NULL THEN 'no_register'
        WHEN channel = 'store' AND employee_key IS NULL THEN 'no_employee'
        WHEN channel = 'online' AND warehouse_key IS NULL THEN 'no_warehouse'
        WHEN promotion_key IS NULL THEN 'no_promotion'
    END AS fault
    FROM silver_lines
    LEFT JOIN headers USING (channel, receipt_number)
    LEFT JOIN gold_dim_customer USING (customer_id)
    LEFT JOIN gold_dim_product USING (product_id)
    LEFT JOIN gold_dim_store USING (store_id)
    LEFT JOIN gold_dim_register USING (register_id)
    LEFT JOIN gold_dim_employee USING (employee_id)
    LEFT JOIN gold_dim_warehouse USING (warehouse_id)
    LEFT JOIN gold_dim_promotion USING (promotion_id)
),
placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY channel, receipt_number, line_number, fault
        ORDER BY extract_date DESC, product_id, promotion_id, quantity, unit_price
    ) AS place
    FROM judged
)
SELECT channel, coalesce(fault, if(place = 1, 'loaded', 'repeated_grain')) AS outcome, count(*) AS lines,
    sum(net_sales_amount)::DECIMAL(22, 2) AS net_amount
FROM placed
GROUP BY ALL
