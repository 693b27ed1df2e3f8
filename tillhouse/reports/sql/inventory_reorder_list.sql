WITH shelves AS (
    SELECT DISTINCT ON (store_id, product_id) *
    FROM silver_inventory
    ORDER BY last_updated DESC NULLS LAST, inventory_id DESC, stock_level
)
SELECT store_id, product_id, stock_level, last_updated,
    CASE WHEN last_updated IS NOT NULL
        THEN coalesce(sum(quantity) FILTER (last_updated::DATE - sale_date BETWEEN 0 AND 27), 0)::BIGINT
    END AS recent_quantity,
    supplier_id, supply_price
FROM shelves LEFT JOIN store_sales USING (store_id, product_id) LEFT JOIN cheapest_offers USING (product_id)
WHERE reorder_flag = 1
GROUP BY store_id, product_id, stock_level, last_updated, supplier_id, supply_price
