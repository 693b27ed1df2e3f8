SELECT row_number() OVER (ORDER BY warehouse_id) AS warehouse_key, *
FROM silver_warehouses
