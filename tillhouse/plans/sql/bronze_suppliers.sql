SELECT try_cast(fields[1] AS BIGINT) AS supplier_id, fields[2] AS supplier_name, fields[3] AS country,
    fields[4] AS phone, extract_date
FROM loaded_lines
WHERE source_name = 'suppliers'
