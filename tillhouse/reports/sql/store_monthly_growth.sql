WITH months AS (
    SELECT store_id, month, sum(net_sales_amount)::DECIMAL(22, 2) AS net_amount FROM store_sales GROUP BY ALL
)
SELECT months.*, last_month.net_amount AS prior_month_amount, last_year.net_amount AS prior_year_amount,
    months.net_amount::DOUBLE / nullif(last_month.net_amount, 0)::DOUBLE AS month_ratio,
    months.net_amount::DOUBLE / nullif(last_year.net_amount, 0)::DOUBLE AS year_ratio
FROM months
LEFT JOIN months last_month
    ON last_month.store_id = months.store_id AND last_month.month = months.month - INTERVAL 1 MONTH
LEFT JOIN months last_year ON last_year.store_id = months.store_id AND last_year.month = months.month - INTERVAL 1 YEAR
