WITH counts AS (
    SELECT 'customers' AS source, count(*) AS all_rows, count(COLUMNS(*)) FROM silver_customers
    UNION ALL BY NAME
    SELECT 'products' AS source, count(*) AS all_rows, count(COLUMNS(*)) FROM silver_products
    UNION ALL BY NAME
    SELECT 'promotions' AS source, count(*) AS all_rows, count(COLUMNS(*)) FROM silver_promotions
    UNION ALL BY NAME
    SELECT 'product_suppliers' AS source, count(*) AS all_rows, count(COLUMNS(*)) FROM silver_product_suppliers
    UNION ALL BY NAME
    SELECT 'pos_transactions' AS source, count(*) AS all_rows, count(COLUMNS(*)) FROM silver_pos_transactions
    UNION ALL BY NAME
    SELECT 'transaction_items' AS source, count(*) AS all_rows, count(COLUMNS(*)) FROM silver_transaction_items
    UNION ALL BY NAME
    SELECT 'online_orders' AS source, count(*) AS all_rows, count(COLUMNS(*)) FROM silver_online_orders
    UNION ALL BY NAME
    SELECT 'online_order_items' AS source, count(*) AS all_rows, count(COLUMNS(*)) FROM silver_online_order_items
    UNION ALL BY NAME
    SELECT 'inventory' AS source, count(*) AS all_rows, count(COLUMNS(*)) FROM silver_inventory
    UNION ALL BY NAME
    SELECT 'deliveries' AS source, count(*) AS all_rows, count(COLUMNS(*)) FROM silver_deliveries
    UNION ALL BY NAME
    SELECT 'payments' AS source, count(*) AS all_rows, count(COLUMNS(*)) FROM silver_payments
)
SELECT source AS table_name, column_name, all_rows AS row_count, all_rows - filled_rows AS null_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (source, all_rows, extract_date)) INTO NAME column_name VALUE filled_rows)
