WITH texts AS (
    SELECT 'transaction_items' AS table_name, COLUMNS(*)::VARCHAR FROM transaction_items
    UNION ALL BY NAME SELECT 'pos_transactions' AS table_name, COLUMNS(*)::VARCHAR FROM pos_transactions
    UNION ALL BY NAME SELECT 'online_order_items' AS table_name, COLUMNS(*)::VARCHAR FROM online_order_items
    UNION ALL BY NAME SELECT 'online_orders' AS table_name, COLUMNS(*)::VARCHAR FROM online_orders
    UNION ALL BY NAME SELECT 'customers' AS table_name, COLUMNS(*)::VARCHAR FROM customers
    UNION ALL BY NAME SELECT 'products' AS table_name, COLUMNS(*)::VARCHAR FROM products
    UNION ALL BY NAME SELECT 'stores' AS table_name, COLUMNS(*)::VARCHAR FROM stores
    UNION ALL BY NAME SELECT 'registers' AS table_name, COLUMNS(*)::VARCHAR FROM registers
    UNION ALL BY NAME SELECT 'employees' AS table_name, COLUMNS(*)::VARCHAR FROM employees
    UNION ALL BY NAME SELECT 'warehouses' AS table_name, COLUMNS(*)::VARCHAR FROM warehouses
    UNION ALL BY NAME SELECT 'promotions' AS table_name, COLUMNS(*)::VARCHAR FROM promotions
),
declared(table_name, column_no) AS (
    SELECT 'transaction_items', row_number() OVER (), * FROM (DESCRIBE transaction_items)
    UNION ALL SELECT 'pos_transactions', row_number() OVER (), * FROM (DESCRIBE pos_transactions)
    UNION ALL SELECT 'online_order_items', row_number() OVER (), * FROM (DESCRIBE online_order_items)
    UNION ALL SELECT 'online_orders', row_number() OVER (), * FROM (DESCRIBE online_orders)
    UNION ALL SELECT 'customers', row_number() OVER (), * FROM (DESCRIBE customers)
    UNION ALL SELECT 'products', row_number() OVER (), * FROM (DESCRIBE products)
    UNION ALL SELECT 'stores', row_number() OVER (), * FROM (DESCRIBE stores)
    UNION ALL SELECT 'registers', row_number() OVER (), * FROM (DESCRIBE registers)
    UNION ALL SELECT 'employees', row_number() OVER (), * FROM (DESCRIBE employees)
    UNION ALL SELECT 'warehouses', row_number() OVER (), * FROM (DESCRIBE warehouses)
    UNION ALL SELECT 'promotions', row_number() OVER (), * FROM (DESCRIBE promotions)
),
cells AS (UNPIVOT texts ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE cell)
SELECT table_name, column_name, column_no::INT AS column_no,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type,
    count(cell) AS filled_rows, count(DISTINCT cell) AS distinct_values,
    CASE WHEN column_type = 'VARCHAR' THEN min(length(cell))::INT END AS min_length,
    CASE WHEN column_type = 'VARCHAR' THEN max(length(cell))::INT END AS max_length,
    CASE WHEN column_type = 'VARCHAR' THEN count(*) FILTER (cell <> trim(cell, ' ')) END AS padded_rows
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, column_no, column_type
