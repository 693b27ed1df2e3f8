-- The fact without its surrogate key, which may number the rows in any order.
SELECT * EXCLUDE (customer_id, product_id, warehouse_id, promotion_id, sale_date, month)
FROM online_sales
