WITH totals AS (
    SELECT customer_id, ((SELECT max(sale_date) FROM sales) - max(sale_date))::INT AS recency_days,
        count(DISTINCT transaction_number) AS store_receipts, count(DISTINCT order_number) AS online_receipts,
        store_receipts + online_receipts AS frequency, sum(net_sales_amount)::DECIMAL(22, 2) AS net_amount
    FROM sales
    GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY net_amount) - 1) // count(*) OVER ())::INT AS monetary_score
FROM totals
