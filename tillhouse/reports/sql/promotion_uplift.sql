WITH windows AS (SELECT promotion_id, start_date, end_date FROM silver_promotions WHERE start_date <= end_date),
promoted AS (
    SELECT promotion_id, product_id, start_date, end_date, sum(discount_amount) AS discount
    FROM sales JOIN windows USING (promotion_id)
    WHERE sale_date BETWEEN start_date AND end_date
    GROUP BY ALL
),
compared AS (
    SELECT promoted.promotion_id, product_id, discount,
        sum(quantity) FILTER (sale_date >= start_date) AS during, sum(quantity) FILTER (sale_date < start_date) AS ahead
    FROM promoted JOIN sales USING (product_id)
    WHERE sale_date BETWEEN start_date - (end_date - start_date + 1)::INT AND end_date
    GROUP BY ALL
)
SELECT promotion_id, count(product_id) AS products, coalesce(sum(discount), 0)::DECIMAL(22, 2) AS discount_amount,
    coalesce(sum(during), 0)::BIGINT AS window_quantity, coalesce(sum(ahead), 0)::BIGINT AS prior_quantity,
    window_quantity / nullif(prior_quantity, 0) AS uplift
FROM windows LEFT JOIN compared USING (promotion_id)
GROUP BY promotion_id
