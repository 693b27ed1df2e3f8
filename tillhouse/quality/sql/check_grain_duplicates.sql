SELECT channel, receipt_number, line_number, count(*) AS copies,
    count(DISTINCT (product_id, promotion_id, quantity, unit_price)) AS variants,
    min(extract_date) AS first_extract, max(extract_date) AS last_extract
FROM silver_lines
GROUP BY ALL
HAVING count(*) > 1
