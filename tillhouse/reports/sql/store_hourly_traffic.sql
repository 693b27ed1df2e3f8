WITH hours AS (
    SELECT store_id, hour(transaction_time)::INT AS hour_of_day,
        count(*) FILTER (dayname(transaction_date) = 'Sunday') AS sun,
        count(*) FILTER (dayname(transaction_date) = 'Monday') AS mon,
        count(*) FILTER (dayname(transaction_date) = 'Tuesday') AS tue,
        count(*) FILTER (dayname(transaction_date) = 'Wednesday') AS wed,
        count(*) FILTER (dayname(transaction_date) = 'Thursday') AS thu,
        count(*) FILTER (dayname(transaction_date) = 'Friday') AS fri,
        count(*) FILTER (dayname(transaction_date) = 'Saturday') AS sat,
        count(*) AS transactions
    FROM silver_pos_transactions
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY transactions DESC, hour_of_day) = 1 AS is_peak
FROM hours
