WITH latest AS (
    SELECT DISTINCT ON (store_id) *
    FROM stores
    ORDER BY extract_date DESC, store_name, city, state, region, opening_date
)
SELECT store_id, trim(COLUMNS(['store_name', 'city', 'state', 'region']), ' '),
    read_time(opening_date)::DATE AS opening_date
FROM latest
WHERE store_id IS NOT NULL AND store_name IS NOT NULL
