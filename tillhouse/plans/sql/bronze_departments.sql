SELECT try_cast(fields[1] AS BIGINT) AS department_id, fields[2] AS department_name, extract_date
FROM loaded_lines
WHERE source_name = 'departments'
