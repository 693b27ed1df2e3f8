WITH numbered(table_name, row_count, net_amount) AS (
    SELECT 'fact_store_sales', count(*), sum(net_sales_amount) FROM store_sales
    UNION ALL SELECT 'fact_online_sales', count(*), sum(net_sales_amount) FROM online_sales
    UNION ALL SELECT 'dim_customer', count(*), NULL FROM gold_dim_customer
    UNION ALL SELECT 'dim_product', count(*), NULL FROM gold_dim_product
    UNION ALL SELECT 'dim_promotion', count(*), NULL FROM gold_dim_promotion
    UNION ALL SELECT 'dim_store', count(*), NULL FROM gold_dim_store
    UNION ALL SELECT 'dim_register', count(*), NULL FROM gold_dim_register
    UNION ALL SELECT 'dim_employee', count(*), NULL FROM gold_dim_employee
    UNION ALL SELECT 'dim_warehouse', count(*), NULL FROM gold_dim_warehouse
)
SELECT table_name, row_count AS rows_inserted, nullif(least(row_count, 1), 0) AS min_key,
    nullif(row_count, 0) AS max_key, net_amount::DECIMAL(22, 2) AS net_amount
FROM numbered
UNION ALL
SELECT 'dim_date', count(*), min(date_key), max(date_key), NULL FROM gold_dim_date
