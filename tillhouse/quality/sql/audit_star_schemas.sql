WITH stars AS (
    SELECT fact_table, count(*)::INT AS dimension_count,
        string_agg('dim_' || stem, ', ' ORDER BY stem) AS dimensions_linked
    FROM star_relations
    GROUP BY fact_table
)
SELECT fact_table, stem || '_key' AS key_column, 'dim_' || stem AS dimension_table, dimension_count,
    dimensions_linked, dimension_count >= 2 AS is_valid_star,
    coalesce(sum(fact_rows) FILTER (key IS NULL), 0)::BIGINT AS null_keys,
    coalesce(sum(fact_rows) FILTER (is_member), 0)::BIGINT AS matched_rows,
    coalesce(max(fact_rows) FILTER (key IS NOT NULL), 0) AS busiest_key_rows
FROM star_relations JOIN stars USING (fact_table) LEFT JOIN star_key_usage USING (fact_table, stem)
GROUP BY ALL
