WITH not_dropped(table_name, kept) AS (
    SELECT table_name, count(*) FROM current_lookups GROUP BY table_name
    UNION ALL SELECT 'customers', count(*) FROM current_customers
    UNION ALL SELECT 'products', count(*) FROM current_products
    UNION ALL SELECT 'promotions', count(*) FROM current_promotions
    UNION ALL SELECT 'pos_transactions', count(*) FROM current_pos_transactions
    UNION ALL SELECT 'online_orders', count(*) FROM current_online_orders
    UNION ALL SELECT 'stores', count(DISTINCT store_id) FROM stores
    UNION ALL SELECT 'registers', count(DISTINCT register_id) FROM registers
    UNION ALL SELECT 'employees', count(DISTINCT employee_id) FROM employees
    UNION ALL SELECT 'warehouses', count(DISTINCT warehouse_id) FROM warehouses
    UNION ALL SELECT 'transaction_items', count(*) FROM priced_lines WHERE channel = 'store'
    UNION ALL SELECT 'online_order_items', count(*) FROM priced_lines WHERE channel = 'online'
    UNION ALL SELECT 'product_suppliers', count(*) FROM silver_product_suppliers
    UNION ALL SELECT 'inventory', count(*) FROM silver_inventory
    UNION ALL SELECT 'deliveries', count(delivery_id) FROM bronze_deliveries
    UNION ALL SELECT 'payments', count(payment_id) FROM bronze_payments WHERE payment_amount > 0
)
SELECT table_name, bronze_load.rows_inserted AS bronze_rows, row_count AS rows_inserted,
    coalesce(kept, 0) - row_count AS rows_quarantined, bronze_rows - coalesce(kept, 0) AS rows_dropped
FROM silver_row_counts JOIN bronze_load USING (table_name) LEFT JOIN not_dropped USING (table_name)
