-- Per relation and key value: the fact rows that hold it, and whether the dimension has it.
WITH fact_keys AS (
    SELECT 'fact_' || channel || '_sales' AS fact_table, replace(key_column, '_key', '') AS stem, key
    FROM (SELECT channel, COLUMNS('_key$')::BIGINT FROM sales)
    UNPIVOT INCLUDE NULLS (key FOR key_column IN (COLUMNS('_key$')))
),
members(stem, key) AS (
    SELECT 'date', date_key FROM gold_dim_date
    UNION ALL SELECT 'customer', customer_key FROM gold_dim_customer
    UNION ALL SELECT 'product', product_key FROM gold_dim_product
    UNION ALL SELECT 'promotion', promotion_key FROM gold_dim_promotion
    UNION ALL SELECT 'store', store_key FROM gold_dim_store
    UNION ALL SELECT 'register', register_key FROM gold_dim_register
    UNION ALL SELECT 'employee', employee_key FROM gold_dim_employee
    UNION ALL SELECT 'warehouse', warehouse_key FROM gold_dim_warehouse
)
SELECT fact_table, stem, fact_keys.key, members.key IS NOT NULL AS is_member, count(*) AS fact_rows
FROM fact_keys JOIN star_relations USING (fact_table, stem) LEFT JOIN members USING (stem, key)
GROUP BY ALL
