WITH totals AS (
    SELECT store_sales.store_id, year(sale_date)::INT AS sale_year, employee_id, employee_name,
        count(DISTINCT transaction_number) AS transactions, sum(net_sales_amount)::DECIMAL(22, 2) AS net_amount
    FROM store_sales JOIN gold_dim_employee USING (employee_id)
    GROUP BY ALL
)
SELECT *, net_amount::DOUBLE / transactions AS average_receipt,
    (rank() OVER (PARTITION BY store_id, sale_year ORDER BY net_amount DESC))::INT AS store_rank
FROM totals
