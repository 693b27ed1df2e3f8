SELECT month, history.loyalty_level AS tier_at_sale, gold_dim_customer.loyalty_level AS tier_now, count(*) AS lines,
    count(DISTINCT customer_id) AS customers, sum(net_sales_amount)::DECIMAL(22, 2) AS net_amount
FROM sales JOIN gold_dim_customer USING (customer_id) JOIN customer_dim_history history USING (customer_id)
WHERE (version_no = 1 OR valid_from <= sale_date) AND (valid_to IS NULL OR sale_date < valid_to)
GROUP BY ALL
