SELECT 'store' AS channel, transaction_number AS receipt_number, transaction_line_no AS line_number, *
FROM store_sales
UNION ALL BY NAME
SELECT 'online' AS channel, order_number::VARCHAR AS receipt_number, order_item_number AS line_number, *
FROM online_sales
