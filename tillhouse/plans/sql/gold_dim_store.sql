SELECT row_number() OVER (ORDER BY store_id) AS store_key, *
FROM silver_stores
