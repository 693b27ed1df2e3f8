WITH latest AS (
    SELECT DISTINCT ON (warehouse_id) *
    FROM warehouses
    ORDER BY extract_date DESC, warehouse_name, city, state
)
SELECT warehouse_id, trim(COLUMNS(['warehouse_name', 'city', 'state']), ' ')
FROM latest
WHERE warehouse_id IS NOT NULL AND warehouse_name IS NOT NULL
