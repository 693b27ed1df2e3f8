SELECT fields[1] AS table_name, try_cast(fields[2] AS BIGINT) AS row_count, extract_date
FROM loaded_lines
WHERE source_name = 'data_quality_report'
