SELECT customer_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
    trim(first_name, ' ') || ' ' || trim(last_name, ' ') AS full_name,
    CASE WHEN upper_trimmed(gender) IN ('M', 'MALE') THEN 'Male'
        WHEN upper_trimmed(gender) IN ('F', 'FEMALE') THEN 'Female' ELSE 'Unknown' END AS gender,
    trim(city, ' ') AS city,
    CASE upper_trimmed(loyalty_level) WHEN 'SILVER' THEN 'Silver' WHEN 'GOLD' THEN 'Gold'
        WHEN 'PLATINUM' THEN 'Platinum' ELSE 'Bronze' END AS loyalty_level,
    trim(email, ' ') AS email
FROM current_customers
WHERE first_name IS NOT NULL AND last_name IS NOT NULL
