SELECT row_number() OVER (ORDER BY product_id) AS product_key, *
FROM silver_products
