WITH tables AS (
    SELECT table_name, max(row_count) AS rows_inserted, sum(null_count)::BIGINT AS null_cells
    FROM bronze_nulls
    GROUP BY ALL
),
faults AS (
    SELECT source_name AS table_name, count(reason) AS malformed_lines,
        count(DISTINCT file_id) FILTER (file_refused) AS files_refused
    FROM delivered_lines
    GROUP BY ALL
)
SELECT tables.*, coalesce(malformed_lines, 0) AS malformed_lines, coalesce(files_refused, 0) AS files_refused
FROM tables LEFT JOIN faults USING (table_name)
