WITH lines AS (
    SELECT try_cast(fields[2] AS BIGINT) AS store_id, try_cast(fields[3] AS BIGINT) AS product_id,
        coalesce(try_cast(fields[4] AS INT), 0) AS stock_level, fields[5] AS last_updated
    FROM delivered_lines
    WHERE source_name = 'inventory' AND reason IS NULL AND fields[1] IS NOT NULL
),
counts AS (
    SELECT store_id, product_id, read_time(last_updated) AS moment, min(stock_level) AS stock_level
    FROM lines
    GROUP BY ALL
),
followed AS (
    SELECT *, min(moment) FILTER (stock_level >= 50) OVER (PARTITION BY store_id, product_id ORDER BY moment DESC)
        AS closed_at
    FROM counts
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT store_id, product_id, min(moment) AS opened_at, closed_at, count(*) AS low_counts,
    min(stock_level) AS lowest_level
FROM followed
WHERE stock_level < 50
GROUP BY ALL
