SELECT DISTINCT table_name, row_count FROM silver_nulls
UNION ALL SELECT 'stores', count(*) FROM silver_stores
UNION ALL SELECT 'registers', count(*) FROM silver_registers
UNION ALL SELECT 'employees', count(*) FROM silver_employees
UNION ALL SELECT 'warehouses', count(*) FROM silver_warehouses
UNION ALL
SELECT table_name, count(lookup_id)
FROM unnest(['brands', 'departments', 'suppliers', 'delivery_providers']) names(table_name)
LEFT JOIN silver_lookups USING (table_name)
GROUP BY table_name
