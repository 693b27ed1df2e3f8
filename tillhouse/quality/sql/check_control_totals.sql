WITH announced AS (
    SELECT lower_trimmed(table_name) AS table_name, sum(row_count)::BIGINT AS expected_rows
    FROM bronze_data_quality_report
    WHERE table_name IS NOT NULL AND row_count IS NOT NULL
    GROUP BY 1
),
staged AS (
    SELECT table_name, rows_inserted AS staged_rows FROM bronze_load WHERE table_name <> 'data_quality_report'
)
SELECT table_name, expected_rows, staged_rows, staged_rows - expected_rows AS difference,
    CASE WHEN expected_rows IS NULL THEN 'not_announced' WHEN staged_rows IS NULL THEN 'unknown_table'
        WHEN difference = 0 THEN 'match' WHEN difference > 0 THEN 'surplus' ELSE 'short' END AS verdict
FROM announced FULL JOIN staged USING (table_name)
