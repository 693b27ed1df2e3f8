WITH tables(table_name, required, limits) AS (
    VALUES
        ('customers', ['customer_id', 'first_name', 'last_name'],
            MAP {'first_name': 100, 'last_name': 100, 'city': 100, 'email': 200}),
        ('products', ['product_id', 'sku', 'product_name'], MAP {'sku': 50, 'product_name': 200, 'package_size': 100}),
        ('pos_transactions', ['transaction_id', 'store_id', 'transaction_time'], MAP {'transaction_id': 50}),
        ('online_orders', ['order_id', 'customer_id', 'warehouse_id', 'order_time', 'order_status'],
            MAP {'order_status': 50}),
        ('transaction_items', ['line_id', 'transaction_id', 'product_id'], NULL),
        ('online_order_items', ['order_item_id', 'order_id', 'product_id'], NULL)
),
rules(table_name, column_name, rule, allowed) AS (
    SELECT table_name, unnest(map_keys(limits)), 'max_length', unnest(map_values(limits)) FROM tables
    UNION ALL SELECT table_name, unnest(required), 'not_null', NULL FROM tables
    UNION ALL SELECT table_name, required[1], 'unique', NULL FROM tables WHERE table_name NOT LIKE '%items'
),
texts AS (
    SELECT 'customers' AS table_name, COLUMNS(*)::VARCHAR FROM customers
    UNION ALL BY NAME SELECT 'products' AS table_name, COLUMNS(*)::VARCHAR FROM products
    UNION ALL BY NAME SELECT 'pos_transactions' AS table_name, COLUMNS(*)::VARCHAR FROM pos_transactions
    UNION ALL BY NAME SELECT 'online_orders' AS table_name, COLUMNS(*)::VARCHAR FROM online_orders
    UNION ALL BY NAME SELECT 'transaction_items' AS table_name, COLUMNS(*)::VARCHAR FROM transaction_items
    UNION ALL BY NAME SELECT 'online_order_items' AS table_name, COLUMNS(*)::VARCHAR FROM online_order_items
),
cells AS (
    SELECT *, true AS is_row FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
)
SELECT table_name, column_name, rule,
    CASE rule WHEN 'not_null' THEN count(is_row) - count(cell)
        WHEN 'unique' THEN count(cell) - count(DISTINCT upper_trimmed(cell))
        ELSE count(*) FILTER (length(trim(cell, ' ')) > allowed) END AS violations,
    violations = 0 AS passed
FROM rules LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, rule
