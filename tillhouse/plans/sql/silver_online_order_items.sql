SELECT *
FROM (
    SELECT order_item_id, order_id, product_id, promotion_id, quantity, unit_price,
        sales_amount, discount_percent, discount_amount, net_sales_amount, extract_date
    FROM priced_lines
    WHERE channel = 'online'
)
WHERE COLUMNS(*) IS NOT NULL
