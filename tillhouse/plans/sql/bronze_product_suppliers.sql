SELECT try_cast(fields[1] AS BIGINT) AS product_id, try_cast(fields[2] AS BIGINT) AS supplier_id,
    try_cast(fields[3] AS DECIMAL(10, 2)) AS supply_price, extract_date
FROM loaded_lines
WHERE source_name = 'product_suppliers'
