WITH calendar AS (
    SELECT channel, unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM sales
    GROUP BY channel
),
days AS (
    SELECT channel, sale_date, count(DISTINCT receipt_number) AS receipts,
        coalesce(sum(net_sales_amount), 0)::DECIMAL(22, 2) AS net_amount
    FROM calendar LEFT JOIN sales USING (channel, sale_date)
    GROUP BY ALL
)
SELECT *,
    (sum(net_amount) OVER (PARTITION BY channel ORDER BY sale_date ROWS 6 PRECEDING))::DECIMAL(22, 2) AS week_amount,
    (sum(net_amount) OVER (PARTITION BY channel, year(sale_date) ORDER BY sale_date))::DECIMAL(22, 2)
        AS year_to_date_amount
FROM days
