SELECT try_cast(fields[1] AS BIGINT) AS inventory_id, try_cast(fields[2] AS BIGINT) AS store_id,
    try_cast(fields[3] AS BIGINT) AS product_id, try_cast(fields[4] AS INT) AS stock_level,
    fields[5] AS last_updated, extract_date
FROM loaded_lines
WHERE source_name = 'inventory'
