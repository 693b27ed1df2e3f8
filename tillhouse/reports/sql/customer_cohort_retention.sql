WITH firsts AS (SELECT customer_id, min(month) AS cohort_month FROM sales GROUP BY customer_id),
cohorts AS (SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM firsts)
SELECT cohort_month, datediff('month', cohort_month, month)::INT AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, sum(net_sales_amount)::DECIMAL(22, 2) AS net_amount,
    active_customers / cohort_size AS retention
FROM sales JOIN cohorts USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
