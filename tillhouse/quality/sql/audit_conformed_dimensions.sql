WITH facts AS (
    SELECT stem, count(*)::INT AS fact_count, string_agg(fact_table, ', ' ORDER BY fact_table) AS fact_tables
    FROM star_relations
    GROUP BY stem
),
used AS (
    SELECT stem, key, bool_or(fact_table = 'fact_store_sales') AS in_store,
        bool_or(fact_table = 'fact_online_sales') AS online
    FROM star_key_usage
    WHERE is_member
    GROUP BY ALL
)
SELECT table_name AS dimension_table, fact_count, fact_tables, fact_count > 1 AS is_conformed,
    rows_inserted AS members, count(*) FILTER (in_store) AS used_in_store, count(*) FILTER (online) AS used_online,
    count(*) FILTER (in_store AND online) AS used_in_both, rows_inserted - count(key) AS unused
FROM facts JOIN gold_load ON table_name = 'dim_' || stem LEFT JOIN used USING (stem)
GROUP BY table_name, fact_count, fact_tables, rows_inserted
