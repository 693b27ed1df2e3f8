SELECT 'bronze' AS layer, * FROM bronze_nulls
UNION ALL
SELECT 'silver', * FROM silver_nulls
