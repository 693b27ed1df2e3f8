WITH RECURSIVE traits(customer_id, trait) AS (
    SELECT customer_id, [lower_trimmed(email)] FROM silver_customers WHERE contains(email, '@')
    UNION ALL
    SELECT customer_id, [lower_trimmed(first_name), lower_trimmed(last_name), lower_trimmed(city)]
    FROM silver_customers
    WHERE first_name <> '' AND last_name <> '' AND city <> ''
),
links AS (SELECT a.customer_id AS near, b.customer_id AS far FROM traits a JOIN traits b USING (trait)),
reached(origin, customer_id) AS (
    SELECT customer_id, customer_id FROM silver_customers
    UNION
    SELECT origin, far FROM reached JOIN links ON near = customer_id WHERE origin < far
)
SELECT customer_id, min(origin) AS master_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY customer_id
