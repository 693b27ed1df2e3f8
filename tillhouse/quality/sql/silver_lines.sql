SELECT 'store' AS channel, transaction_id AS receipt_number, line_id AS line_number, * FROM silver_transaction_items
UNION ALL BY NAME
SELECT 'online' AS channel, order_id::VARCHAR AS receipt_number, order_item_id AS line_number, *
FROM silver_online_order_items
