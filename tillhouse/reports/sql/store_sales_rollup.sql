SELECT CASE grouping(region, store_id, month) WHEN 0 THEN 'month' WHEN 1 THEN 'store' WHEN 3 THEN 'region'
        ELSE 'chain' END AS level,
    region, store_id, month, count(*) AS lines, count(DISTINCT transaction_number) AS transactions,
    sum(quantity)::BIGINT AS quantity, sum(gross_sales_amount)::DECIMAL(22, 2) AS gross_amount,
    sum(discount_amount)::DECIMAL(22, 2) AS discount_amount, sum(net_sales_amount)::DECIMAL(22, 2) AS net_amount
FROM store_sales JOIN gold_dim_store USING (store_id)
GROUP BY ROLLUP (region, store_id, month)
HAVING count(*) > 0
