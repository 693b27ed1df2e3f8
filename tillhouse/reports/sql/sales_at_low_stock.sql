WITH counts AS (
    SELECT DISTINCT ON (store_id, product_id, last_updated) store_id, product_id, last_updated AS sale_time,
        reorder_flag
    FROM silver_inventory
    WHERE last_updated IS NOT NULL
    ORDER BY inventory_id DESC, stock_level
)
SELECT store_id, month, CASE reorder_flag WHEN 1 THEN 'low' WHEN 0 THEN 'ok' ELSE 'unknown' END AS stock_state,
    count(*) AS lines, sum(quantity)::BIGINT AS quantity, sum(net_sales_amount)::DECIMAL(22, 2) AS net_amount
FROM store_sales ASOF LEFT JOIN counts USING (store_id, product_id, sale_time)
GROUP BY ALL
