SELECT channel, month, count(*) AS lines, count(DISTINCT receipt_number) AS receipts,
    count(DISTINCT customer_id) AS customers, sum(quantity)::BIGINT AS quantity,
    sum(gross_sales_amount)::DECIMAL(22, 2) AS gross_amount,
    sum(discount_amount)::DECIMAL(22, 2) AS discount_amount,
    sum(net_sales_amount)::DECIMAL(22, 2) AS net_amount
FROM sales
GROUP BY ALL
