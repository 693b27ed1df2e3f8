SELECT *
FROM (
    SELECT line_id, upper_trimmed(transaction_id) AS transaction_id, product_id, promotion_id, quantity, unit_price,
        sales_amount, discount_percent, discount_amount, net_sales_amount, extract_date
    FROM priced_lines
    WHERE channel = 'store'
)
WHERE COLUMNS(*) IS NOT NULL
