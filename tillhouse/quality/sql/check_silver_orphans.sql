WITH children(child_table, columns) AS (
    VALUES
        ('transaction_items', ['transaction_id', 'product_id', 'promotion_id']),
        ('pos_transactions', ['store_id', 'register_id', 'employee_id', 'customer_id']),
        ('online_order_items', ['order_id', 'product_id', 'promotion_id']),
        ('online_orders', ['customer_id', 'warehouse_id']),
        ('payments', ['order_id']),
        ('deliveries', ['order_id', 'provider_id']),
        ('inventory', ['store_id', 'product_id']),
        ('product_suppliers', ['product_id', 'supplier_id']),
        ('products', ['brand_id', 'department_id']),
        ('registers', ['store_id']),
        ('employees', ['store_id'])
),
child_rows(child_table, ids) AS (
    SELECT 'transaction_items', [transaction_id, product_id::VARCHAR, promotion_id::VARCHAR]
    FROM silver_transaction_items
    UNION ALL SELECT 'pos_transactions', [store_id, register_id, employee_id, customer_id] FROM silver_pos_transactions
    UNION ALL SELECT 'online_order_items', [order_id, product_id, promotion_id] FROM silver_online_order_items
    UNION ALL SELECT 'online_orders', [customer_id, warehouse_id] FROM silver_online_orders
    UNION ALL SELECT 'payments', [order_id] FROM silver_payments
    UNION ALL SELECT 'deliveries', [order_id, provider_id] FROM silver_deliveries
    UNION ALL SELECT 'inventory', [store_id, product_id] FROM silver_inventory
    UNION ALL SELECT 'product_suppliers', [product_id, supplier_id] FROM silver_product_suppliers
    UNION ALL SELECT 'products', [brand_id, department_id] FROM silver_products
    UNION ALL SELECT 'registers', [store_id] FROM silver_registers
    UNION ALL SELECT 'employees', [store_id] FROM silver_employees
),
parents(column_name, id) AS (
    SELECT 'transaction_id', transaction_id FROM silver_pos_transactions
    UNION ALL SELECT 'order_id', order_id FROM silver_online_orders
    UNION ALL SELECT 'product_id', product_id FROM silver_products
    UNION ALL SELECT 'promotion_id', promotion_id FROM gold_dim_promotion
    UNION ALL SELECT 'customer_id', customer_id FROM silver_customers
    UNION ALL SELECT 'store_id', store_id FROM silver_stores
    UNION ALL SELECT 'register_id', register_id FROM silver_registers
    UNION ALL SELECT 'employee_id', employee_id FROM silver_employees
    UNION ALL SELECT 'warehouse_id', warehouse_id FROM silver_warehouses
    UNION ALL SELECT replace(table_name, 'delivery_', '')[:-2] || '_id', lookup_id FROM silver_lookups
),
cells AS (
    SELECT child_table, ids IS NOT NULL AS is_row, unnest(columns) AS column_name, unnest(ids) AS id
    FROM children LEFT JOIN child_rows USING (child_table)
)
SELECT child_table, column_name, count(*) FILTER (is_row) AS child_rows,
    count(*) FILTER (is_row AND cells.id IS NULL) AS null_rows,
    count(cells.id) FILTER (parents.id IS NULL) AS orphan_rows,
    count(DISTINCT cells.id) FILTER (parents.id IS NULL) AS orphan_keys
FROM cells LEFT JOIN parents USING (column_name, id)
GROUP BY ALL
