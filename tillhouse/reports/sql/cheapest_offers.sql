SELECT DISTINCT ON (product_id) *, count(DISTINCT supplier_id) OVER (PARTITION BY product_id) AS suppliers
FROM silver_product_suppliers
ORDER BY supply_price, supplier_id
