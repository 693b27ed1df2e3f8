SELECT DISTINCT ON (customer_id) *
FROM customers
WHERE customer_id IS NOT NULL
ORDER BY extract_date DESC, first_name, last_name, gender, city, loyalty_level, email
