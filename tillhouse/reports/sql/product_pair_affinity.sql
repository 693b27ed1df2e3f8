WITH singles AS (SELECT product_id, count(*) AS baskets FROM basket_items GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets
    FROM basket_items a JOIN basket_items b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT pairs.*, a.baskets AS baskets_a, b.baskets AS baskets_b,
    pair_baskets / a.baskets AS confidence_ab, pair_baskets / b.baskets AS confidence_ba,
    pair_baskets * (SELECT count(DISTINCT transaction_id) FROM basket_items) / (a.baskets * b.baskets) AS lift
FROM pairs JOIN singles a ON a.product_id = product_a JOIN singles b ON b.product_id = product_b
