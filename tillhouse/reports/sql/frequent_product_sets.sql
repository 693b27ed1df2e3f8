WITH twos AS (
    SELECT transaction_id, [a.product_id, b.product_id] AS ids
    FROM basket_items a JOIN basket_items b USING (transaction_id)
    WHERE b.product_id > a.product_id
    QUALIFY count(*) OVER (PARTITION BY a.product_id, b.product_id) >= 10
),
threes AS (
    SELECT transaction_id, list_append(twos.ids, product_id) AS ids
    FROM twos JOIN basket_items USING (transaction_id)
    WHERE product_id > twos.ids[2]
    QUALIFY count(*) OVER (PARTITION BY twos.ids, product_id) >= 10
),
fours AS (
    SELECT transaction_id, list_append(threes.ids, product_id) AS ids
    FROM threes JOIN basket_items USING (transaction_id)
    WHERE product_id > threes.ids[3]
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, count(*) AS baskets,
    count(*) / (SELECT count(DISTINCT transaction_id) FROM basket_items) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY ids
HAVING count(*) >= 10
