WITH latest AS (
    SELECT DISTINCT ON (register_id) *
    FROM registers
    ORDER BY extract_date DESC, store_id, register_number
)
SELECT register_id, store_id, register_number
FROM latest
WHERE register_id IS NOT NULL AND store_id IS NOT NULL
