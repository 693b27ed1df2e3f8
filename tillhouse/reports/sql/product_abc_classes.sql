WITH totals AS (
    SELECT product_id, sum(net_sales_amount)::DECIMAL(22, 2) AS net_amount
    FROM sales
    GROUP BY product_id
    HAVING net_amount > 0
),
ranked AS (
    SELECT *, row_number() OVER ranking AS sales_rank, sum(net_amount) OVER ranking AS so_far,
        sum(net_amount) OVER () AS overall
    FROM totals
    WINDOW ranking AS (ORDER BY net_amount DESC, product_id)
)
SELECT product_id, net_amount, sales_rank, so_far::DOUBLE / overall::DOUBLE AS cumulative_share,
    CASE WHEN (so_far - net_amount) * 5 < overall * 4 THEN 'A'
        WHEN (so_far - net_amount) * 20 < overall * 19 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
