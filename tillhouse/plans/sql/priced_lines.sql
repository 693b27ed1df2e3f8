-- The lines of both channels that sell something. An amount that is too large is null.
WITH lines AS (
    SELECT 'store' AS channel, * FROM transaction_items WHERE line_id IS NOT NULL
    UNION ALL BY NAME
    SELECT 'online' AS channel, * FROM online_order_items WHERE order_item_id IS NOT NULL
),
exact AS (
    SELECT lines.* REPLACE (coalesce(lines.promotion_id, 0) AS promotion_id),
        coalesce(discount_percent, 0)::DECIMAL(5, 2) AS rate,
        quantity * unit_price::DECIMAL(22, 2) AS gross, gross * rate * 0.01 AS discount
    FROM lines LEFT JOIN silver_promotions USING (promotion_id)
    WHERE quantity > 0 AND unit_price > 0
)
SELECT * EXCLUDE (rate, gross, discount),
    try_cast(gross AS DECIMAL(12, 2)) AS sales_amount, rate AS discount_percent,
    try_cast(round(discount, 2) AS DECIMAL(12, 2)) AS discount_amount,
    try_cast(round(gross - discount, 2) AS DECIMAL(12, 2)) AS net_sales_amount
FROM exact
