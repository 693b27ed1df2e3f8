WITH days(full_date) AS (
    SELECT transaction_date FROM silver_pos_transactions UNION SELECT order_date FROM silver_online_orders
)
SELECT strftime(full_date, '%Y%m%d')::INT AS date_key, full_date,
    (dayofweek(full_date) + 1)::INT AS day_number_of_week, dayname(full_date) AS day_name,
    day(full_date)::INT AS day_number_of_month, dayofyear(full_date)::INT AS day_number_of_year,
    strftime(full_date, '%U')::INT + (dayofweek(date_trunc('year', full_date)) > 0)::INT AS week_number_of_year,
    month(full_date)::INT AS month_number, monthname(full_date) AS month_name,
    quarter(full_date)::INT AS quarter_number, year(full_date)::INT AS year_number,
    isodow(full_date) > 5 AS is_weekend
FROM days
