SELECT product_id, month,
    sum(if(channel = 'store', quantity, 0))::BIGINT AS store_quantity,
    sum(if(channel = 'store', net_sales_amount, 0))::DECIMAL(22, 2) AS store_amount,
    sum(if(channel = 'online', quantity, 0))::BIGINT AS online_quantity,
    sum(if(channel = 'online', net_sales_amount, 0))::DECIMAL(22, 2) AS online_amount,
    online_amount::DOUBLE / nullif(store_amount + online_amount, 0)::DOUBLE AS online_share
FROM sales
GROUP BY product_id, month
