SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, *
FROM silver_customers
