WITH daily AS (
    SELECT DISTINCT ON (customer_id, extract_date) *
    FROM customers
    WHERE customer_id IS NOT NULL
    ORDER BY first_name, last_name, gender, city, loyalty_level, email
),
cleaned AS (
    SELECT customer_id, trim(city, ' ') AS city, extract_date AS valid_from,
        CASE upper_trimmed(loyalty_level) WHEN 'SILVER' THEN 'Silver' WHEN 'GOLD' THEN 'Gold'
            WHEN 'PLATINUM' THEN 'Platinum' ELSE 'Bronze' END AS loyalty_level
    FROM daily
    WHERE first_name IS NOT NULL AND last_name IS NOT NULL
),
changes AS (
    SELECT *
    FROM cleaned
    WINDOW days AS (PARTITION BY customer_id ORDER BY valid_from)
    QUALIFY city IS DISTINCT FROM lag(city) OVER days OR loyalty_level IS DISTINCT FROM lag(loyalty_level) OVER days
)
SELECT customer_id, (row_number() OVER versions)::INT AS version_no, city, loyalty_level, valid_from,
    lead(valid_from) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW versions AS (PARTITION BY customer_id ORDER BY valid_from)
