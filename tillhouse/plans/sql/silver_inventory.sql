SELECT inventory_id, store_id, product_id, coalesce(stock_level, 0) AS stock_level,
    read_time(last_updated) AS last_updated, (coalesce(stock_level, 0) < 50)::INT AS reorder_flag
FROM bronze_inventory
WHERE COLUMNS('_id$') IS NOT NULL
