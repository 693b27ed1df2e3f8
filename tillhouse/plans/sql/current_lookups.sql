WITH entries(table_name, lookup_id, name, country, phone, extract_date) AS (
    SELECT 'suppliers', supplier_id, supplier_name, country, phone, extract_date FROM bronze_suppliers
    UNION ALL SELECT 'brands', brand_id, brand_name, NULL, NULL, extract_date FROM bronze_brands
    UNION ALL SELECT 'departments', department_id, department_name, NULL, NULL, extract_date FROM bronze_departments
    UNION ALL
    SELECT 'delivery_providers', provider_id, provider_name, NULL, phone, extract_date FROM bronze_delivery_providers
)
SELECT DISTINCT ON (table_name, lookup_id) *
FROM entries
WHERE lookup_id IS NOT NULL
ORDER BY extract_date DESC, name, country, phone
