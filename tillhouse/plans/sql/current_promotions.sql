SELECT DISTINCT ON (promotion_id) *
FROM promotions
WHERE promotion_id IS NOT NULL
ORDER BY extract_date DESC, promo_type, discount_percent, start_date, end_date
