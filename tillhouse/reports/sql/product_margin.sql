WITH totals AS (
    SELECT product_id, sum(quantity)::BIGINT AS quantity, sum(net_sales_amount)::DECIMAL(22, 2) AS net_amount
    FROM sales
    GROUP BY product_id
)
SELECT totals.*, coalesce(suppliers, 0) AS suppliers, supplier_id, supply_price,
    (net_amount - quantity * supply_price)::DECIMAL(32, 2) AS margin_amount
FROM totals LEFT JOIN cheapest_offers USING (product_id)
