SELECT promotion_id, channel,
    CASE WHEN (start_date <= end_date) IS NOT TRUE THEN 'no_window' WHEN sale_date < start_date THEN 'early'
        WHEN sale_date > end_date THEN 'late' ELSE 'inside' END AS timing,
    count(*) AS lines, sum(discount_amount)::DECIMAL(22, 2) AS discount_amount,
    (max(greatest(start_date - sale_date, sale_date - end_date, 0)) FILTER (start_date <= end_date))::INT
        AS max_days_outside
FROM sales JOIN silver_promotions USING (promotion_id)
GROUP BY ALL
