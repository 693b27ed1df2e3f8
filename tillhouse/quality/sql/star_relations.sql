SELECT 'fact_store_sales' AS fact_table,
    unnest(['date', 'customer', 'product', 'promotion', 'store', 'register', 'employee']) AS stem
UNION ALL
SELECT 'fact_online_sales', unnest(['date', 'customer', 'product', 'promotion', 'warehouse'])
