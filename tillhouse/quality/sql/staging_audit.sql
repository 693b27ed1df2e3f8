WITH counts AS (
    SELECT coalesce(table_name, 'TOTAL') AS table_name,
        sum(rows_inserted)::BIGINT AS bronze_rows, sum(row_count)::BIGINT AS silver_rows
    FROM silver_row_counts JOIN bronze_load USING (table_name)
    GROUP BY ROLLUP (table_name)
)
SELECT *, silver_rows - bronze_rows AS difference,
    CASE sign(difference) WHEN 0 THEN 'OK' WHEN -1 THEN 'NOTE' ELSE 'CHECK' END AS assessment,
    silver_rows = 0 AS silver_empty
FROM counts
