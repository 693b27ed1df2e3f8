WITH typed AS (
    SELECT promotion_id, trim(promo_type, ' ') AS promo_type,
        coalesce(discount_percent, 0)::DECIMAL(5, 2) AS discount_percent,
        read_time(start_date)::DATE AS start_date, read_time(end_date)::DATE AS end_date
    FROM current_promotions
    WHERE promo_type IS NOT NULL AND promotion_id <> 0
)
SELECT *, (end_date - start_date)::INT AS promo_duration_days
FROM typed
