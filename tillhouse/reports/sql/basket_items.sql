SELECT DISTINCT transaction_id, product_id
FROM silver_transaction_items
