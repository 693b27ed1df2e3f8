SELECT try_cast(fields[1] AS BIGINT) AS provider_id, fields[2] AS provider_name, fields[3] AS phone, extract_date
FROM loaded_lines
WHERE source_name = 'delivery_providers'
