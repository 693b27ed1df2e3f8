SELECT try_cast(fields[1] AS BIGINT) AS brand_id, fields[2] AS brand_name, extract_date
FROM loaded_lines
WHERE source_name = 'brands'
