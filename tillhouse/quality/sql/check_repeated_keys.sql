WITH raw_rows(table_name, key_value, names, content) AS (
    SELECT 'customers', customer_id::VARCHAR, ['first_name', 'last_name', 'gender', 'city', 'loyalty_level', 'email'],
        [first_name, last_name, gender, city, loyalty_level, email]
    FROM customers
    UNION ALL
    SELECT 'products', product_id::VARCHAR, ['sku', 'product_name', 'brand_id', 'department_id', 'package_size'],
        [sku, product_name, brand_id::VARCHAR, department_id::VARCHAR, package_size]
    FROM products
    UNION ALL
    SELECT 'pos_transactions', upper_trimmed(transaction_id),
        ['store_id', 'register_id', 'employee_id', 'customer_id', 'transaction_time'],
        [store_id::VARCHAR, register_id::VARCHAR, employee_id::VARCHAR, customer_id::VARCHAR, transaction_time]
    FROM pos_transactions
    UNION ALL
    SELECT 'online_orders', order_id::VARCHAR,
        ['customer_id', 'warehouse_id', 'order_time', 'order_status', 'order_total'],
        [customer_id::VARCHAR, warehouse_id::VARCHAR, order_time, order_status, order_total::VARCHAR]
    FROM online_orders
),
repeated AS (
    SELECT table_name, key_value, names, count(*) AS copies, list(DISTINCT content) AS contents
    FROM raw_rows
    WHERE key_value IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT table_name, key_value, copies, len(contents) AS variants,
    coalesce(array_to_string(list_filter(names, lambda name, place: list_bool_or(
        list_transform(contents, lambda variant: variant[place] IS DISTINCT FROM contents[1][place])
    )), ','), '') AS differing_columns
FROM repeated
