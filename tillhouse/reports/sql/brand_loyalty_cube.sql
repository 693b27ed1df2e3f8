SELECT channel, brand_name, loyalty_level, count(*) AS lines, count(DISTINCT customer_id) AS customers,
    sum(quantity)::BIGINT AS quantity, sum(net_sales_amount)::DECIMAL(22, 2) AS net_amount
FROM sales JOIN gold_dim_product USING (product_id) JOIN gold_dim_customer USING (customer_id)
GROUP BY CUBE (channel, brand_name, loyalty_level)
HAVING count(*) > 0
