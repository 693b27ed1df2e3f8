SELECT channel, receipt_number, line_number, sale_date,
    if(channel = 'store', store_name, warehouse_name) AS location_name,
    if(channel = 'store', gold_dim_store.state, gold_dim_warehouse.state) AS location_state,
    order_status, customer_id, loyalty_level, product_id, brand_name, department_name, promo_type,
    quantity, gross_sales_amount, discount_amount, net_sales_amount
FROM sales
JOIN gold_dim_customer USING (customer_id)
JOIN gold_dim_product USING (product_id)
JOIN gold_dim_promotion USING (promotion_id)
LEFT JOIN gold_dim_store USING (store_id)
LEFT JOIN gold_dim_warehouse USING (warehouse_id)
