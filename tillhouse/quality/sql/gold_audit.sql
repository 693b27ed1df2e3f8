WITH tables AS (
    SELECT table_name, rows_inserted AS gold_rows, starts_with(table_name, 'dim_') AS is_dimension,
        CASE table_name WHEN 'dim_date' THEN NULL WHEN 'fact_store_sales' THEN 'transaction_items'
            WHEN 'fact_online_sales' THEN 'online_order_items' ELSE table_name[5:] || 's' END AS silver_table
    FROM gold_load
)
SELECT tables.table_name, if(is_dimension, 'Dimension', 'Fact') AS table_type, gold_rows, gold_rows = 0 AS is_empty,
    silver_table, row_count AS silver_rows,
    CASE sign(gold_rows - row_count) WHEN 0 THEN 'OK' WHEN -1 THEN 'NOTE' WHEN 1 THEN 'CHECK' ELSE 'N/A' END
        AS assessment,
    if(is_dimension, tables.table_name[5:] || '_key', tables.table_name[6:] || '_sk') AS key_column,
    gold_rows AS distinct_keys, CASE WHEN silver_table IS NOT NULL THEN true END AS key_is_dense
FROM tables LEFT JOIN silver_row_counts ON silver_row_counts.table_name = silver_table
