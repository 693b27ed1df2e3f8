WITH counts AS (
    SELECT 'transaction_items' AS source, count(*) AS all_rows, count(COLUMNS(*)) FROM transaction_items
    UNION ALL BY NAME
    SELECT 'pos_transactions' AS source, count(*) AS all_rows, count(COLUMNS(*)) FROM pos_transactions
    UNION ALL BY NAME
    SELECT 'online_order_items' AS source, count(*) AS all_rows, count(COLUMNS(*)) FROM online_order_items
    UNION ALL BY NAME
    SELECT 'online_orders' AS source, count(*) AS all_rows, count(COLUMNS(*)) FROM online_orders
    UNION ALL BY NAME
    SELECT 'customers' AS source, count(*) AS all_rows, count(COLUMNS(*)) FROM customers
    UNION ALL BY NAME
    SELECT 'products' AS source, count(*) AS all_rows, count(COLUMNS(*)) FROM products
    UNION ALL BY NAME
    SELECT 'stores' AS source, count(*) AS all_rows, count(COLUMNS(*)) FROM stores
    UNION ALL BY NAME
    SELECT 'registers' AS source, count(*) AS all_rows, count(COLUMNS(*)) FROM registers
    UNION ALL BY NAME
    SELECT 'employees' AS source, count(*) AS all_rows, count(COLUMNS(*)) FROM employees
    UNION ALL BY NAME
    SELECT 'warehouses' AS source, count(*) AS all_rows, count(COLUMNS(*)) FROM warehouses
    UNION ALL BY NAME
    SELECT 'promotions' AS source, count(*) AS all_rows, count(COLUMNS(*)) FROM promotions
    UNION ALL BY NAME
    SELECT 'inventory' AS source, count(*) AS all_rows, count(COLUMNS(*)) FROM bronze_inventory
    UNION ALL BY NAME
    SELECT 'payments' AS source, count(*) AS all_rows, count(COLUMNS(*)) FROM bronze_payments
    UNION ALL BY NAME
    SELECT 'deliveries' AS source, count(*) AS all_rows, count(COLUMNS(*)) FROM bronze_deliveries
    UNION ALL BY NAME
    SELECT 'product_suppliers' AS source, count(*) AS all_rows, count(COLUMNS(*)) FROM bronze_product_suppliers
    UNION ALL BY NAME
    SELECT 'brands' AS source, count(*) AS all_rows, count(COLUMNS(*)) FROM bronze_brands
    UNION ALL BY NAME
    SELECT 'departments' AS source, count(*) AS all_rows, count(COLUMNS(*)) FROM bronze_departments
    UNION ALL BY NAME
    SELECT 'suppliers' AS source, count(*) AS all_rows, count(COLUMNS(*)) FROM bronze_suppliers
    UNION ALL BY NAME
    SELECT 'delivery_providers' AS source, count(*) AS all_rows, count(COLUMNS(*)) FROM bronze_delivery_providers
    UNION ALL BY NAME
    SELECT 'data_quality_report' AS source, count(*) AS all_rows, count(COLUMNS(*)) FROM bronze_data_quality_report
)
SELECT source AS table_name, column_name, all_rows AS row_count, all_rows - filled_rows AS null_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (source, all_rows, extract_date)) INTO NAME column_name VALUE filled_rows)
