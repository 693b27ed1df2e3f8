WITH repeated AS (
    SELECT channel FROM sales GROUP BY channel, receipt_number, line_number HAVING count(*) > 1
),
checks(check_name, subject, observed) AS (
    SELECT 'row_count', table_name, rows_inserted FROM gold_load
    UNION ALL
    SELECT 'silver_source_rows', 'fact_store_sales', count(*)
    FROM silver_transaction_items SEMI JOIN silver_pos_transactions USING (transaction_id)
    UNION ALL
    SELECT 'silver_source_rows', 'fact_online_sales', count(*)
    FROM silver_online_order_items SEMI JOIN silver_online_orders USING (order_id)
    UNION ALL SELECT 'grain_duplicates', 'fact_store_sales', count(*) FROM repeated WHERE channel = 'store'
    UNION ALL SELECT 'grain_duplicates', 'fact_online_sales', count(*) FROM repeated WHERE channel = 'online'
    UNION ALL
    SELECT 'orphans', fact_table || ' -> dim_' || stem, coalesce(sum(fact_rows) FILTER (NOT is_member), 0)::BIGINT
    FROM star_relations LEFT JOIN star_key_usage USING (fact_table, stem)
    GROUP BY fact_table, stem
)
SELECT *, CASE WHEN check_name IN ('grain_duplicates', 'orphans') THEN observed = 0 END AS passed
FROM checks
