WITH carried AS (
    SELECT *, unnest(generate_series(date_trunc('month', last_updated), DATE '2025-02-01', INTERVAL 1 MONTH))::DATE AS month
    FROM silver_inventory
    WHERE last_updated < DATE '2025-03-01'
), in_force AS (
    SELECT DISTINCT ON (store_id, product_id, month) *
    FROM carried
    ORDER BY last_updated DESC, inventory_id DESC, stock_level
), sold AS (
    SELECT store_id, product_id, month, sum(quantity) AS units FROM store_sales GROUP BY ALL
)
SELECT store_key, product_key, month, stock_level, reorder_flag,
    (last_day(month) - last_updated::DATE)::INT AS count_age_days,
    (stock_level::DECIMAL(20, 0) * supply_price)::DECIMAL(22, 2) AS stock_value,
    coalesce(units, 0)::BIGINT AS sold_quantity
FROM in_force
JOIN gold_dim_store USING (store_id)
JOIN gold_dim_product USING (product_id)
LEFT JOIN cheapest_offers USING (product_id)
LEFT JOIN sold USING (store_id, product_id, month)
