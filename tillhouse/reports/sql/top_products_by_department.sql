WITH totals AS (
    SELECT department_name, month, product_id, product_name, sum(quantity)::BIGINT AS quantity,
        sum(net_sales_amount)::DECIMAL(22, 2) AS net_amount
    FROM sales JOIN gold_dim_product USING (product_id)
    GROUP BY ALL
)
SELECT department_name, month,
    (row_number() OVER (PARTITION BY department_name, month ORDER BY net_amount DESC, product_id))::INT AS sales_rank,
    product_id, product_name, quantity, net_amount,
    net_amount::DOUBLE / nullif(sum(net_amount) OVER (PARTITION BY department_name, month), 0)::DOUBLE
        AS department_share
FROM totals
QUALIFY sales_rank <= 10
