WITH lines AS (
    SELECT DISTINCT ON (transaction_id, line_id) *
    FROM silver_transaction_items
    ORDER BY extract_date DESC, product_id, promotion_id, quantity, unit_price
)
SELECT store_id, transaction_date, count(*) AS lines, sum(quantity)::BIGINT AS quantity,
    sum(net_sales_amount)::DECIMAL(22, 2) AS net_amount
FROM lines JOIN silver_pos_transactions USING (transaction_id)
GROUP BY ALL
