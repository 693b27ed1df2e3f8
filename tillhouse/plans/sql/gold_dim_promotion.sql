SELECT 1 + row_number() OVER (ORDER BY promotion_id) AS promotion_key, *
FROM silver_promotions
UNION ALL
SELECT 1, 0, 'No Promotion', 0::DECIMAL(5, 2), NULL, NULL, 0
