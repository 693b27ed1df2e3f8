SELECT product_id, trim(sku, ' ') AS sku, trim(product_name, ' ') AS product_name,
    brand_id, coalesce(brand.name, 'Unknown') AS brand_name,
    department_id, coalesce(department.name, 'Unknown') AS department_name,
    coalesce(trim(package_size, ' '), 'N/A') AS package_size
FROM current_products
LEFT JOIN silver_lookups brand ON brand.table_name = 'brands' AND brand.lookup_id = brand_id
LEFT JOIN silver_lookups department ON department.table_name = 'departments' AND department.lookup_id = department_id
WHERE sku IS NOT NULL AND product_name IS NOT NULL
