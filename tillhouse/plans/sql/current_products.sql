SELECT DISTINCT ON (product_id) *
FROM products
WHERE product_id IS NOT NULL
ORDER BY extract_date DESC, sku, product_name, brand_id, department_id, package_size
