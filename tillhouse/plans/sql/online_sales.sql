-- The rows of the online sales fact, with the ids and date of each sale beside its keys.
SELECT DISTINCT ON (order_id, order_item_id)
    strftime(order_date, '%Y%m%d')::INT AS date_key, customer_key, product_key, warehouse_key, promotion_key,
    order_id AS order_number, order_item_id AS order_item_number, order_status,
    quantity, unit_price, sales_amount AS gross_sales_amount, discount_amount, net_sales_amount,
    customer_id, product_id, warehouse_id, promotion_id,
    order_date AS sale_date, date_trunc('month', order_date)::DATE AS month
FROM silver_online_order_items
JOIN silver_online_orders USING (order_id)
JOIN gold_dim_customer USING (customer_id)
JOIN gold_dim_product USING (product_id)
JOIN gold_dim_warehouse USING (warehouse_id)
JOIN gold_dim_promotion USING (promotion_id)
ORDER BY extract_date DESC, product_id, promotion_id, quantity, unit_price
