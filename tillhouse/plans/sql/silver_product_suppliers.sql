SELECT product_id, supplier_id, supply_price
FROM bronze_product_suppliers
WHERE product_id IS NOT NULL AND supplier_id IS NOT NULL AND supply_price > 0
