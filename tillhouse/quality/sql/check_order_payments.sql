WITH lines AS (SELECT order_id, sum(net_sales_amount) AS net FROM silver_online_order_items GROUP BY order_id),
paid AS (SELECT order_id, sum(payment_amount) AS amount, count(*) AS parts FROM silver_payments GROUP BY order_id)
SELECT order_id, order_total, coalesce(net, 0)::DECIMAL(22, 2) AS lines_amount,
    coalesce(amount, 0)::DECIMAL(22, 2) AS paid_amount, coalesce(parts, 0) AS payments,
    lines_amount = order_total AS lines_match,
    CASE WHEN order_total IS NULL THEN 'no_order' WHEN paid_amount = order_total THEN 'settled'
        WHEN parts IS NULL THEN 'unpaid' WHEN paid_amount < order_total THEN 'underpaid' ELSE 'overpaid' END
        AS payment_state
FROM silver_online_orders FULL JOIN lines USING (order_id) FULL JOIN paid USING (order_id)
