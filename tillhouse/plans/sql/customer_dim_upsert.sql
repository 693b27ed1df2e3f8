WITH batches AS (
    SELECT DISTINCT ON (customer_id, batch_no) *,
        1 + (extract_date >= '2023-07-01')::INT + (extract_date >= '2024-07-01')::INT AS batch_no
    FROM customers
    WHERE customer_id IS NOT NULL
    ORDER BY extract_date DESC, first_name, last_name, gender, city, loyalty_level, email
),
merged AS (
    SELECT *, min(batch_no) OVER (PARTITION BY customer_id) AS first_batch
    FROM batches
    WHERE first_name IS NOT NULL AND last_name IS NOT NULL
    QUALIFY batch_no = max(batch_no) OVER (PARTITION BY customer_id)
)
SELECT row_number() OVER (ORDER BY first_batch, customer_id) AS customer_key, customer_id,
    trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
    trim(first_name, ' ') || ' ' || trim(last_name, ' ') AS full_name,
    CASE WHEN upper_trimmed(gender) IN ('M', 'MALE') THEN 'Male'
        WHEN upper_trimmed(gender) IN ('F', 'FEMALE') THEN 'Female' ELSE 'Unknown' END AS gender,
    trim(city, ' ') AS city,
    CASE upper_trimmed(loyalty_level) WHEN 'SILVER' THEN 'Silver' WHEN 'GOLD' THEN 'Gold'
        WHEN 'PLATINUM' THEN 'Platinum' ELSE 'Bronze' END AS loyalty_level,
    trim(email, ' ') AS email, first_batch, batch_no AS last_batch
FROM merged
