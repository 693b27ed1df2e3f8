WITH tables(layer, row_count) AS (
    SELECT 'bronze', rows_inserted FROM bronze_load
    UNION ALL SELECT 'silver', row_count FROM silver_row_counts
    UNION ALL SELECT 'gold', rows_inserted FROM gold_load
)
SELECT layer, count(*) AS tables, count(*) FILTER (row_count = 0) AS empty_tables, sum(row_count)::BIGINT AS total_rows
FROM tables
GROUP BY layer
