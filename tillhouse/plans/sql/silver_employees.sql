WITH latest AS (
    SELECT DISTINCT ON (employee_id) *
    FROM employees
    ORDER BY extract_date DESC, name, gender, position, store_id, hire_date
)
SELECT employee_id, trim(name, ' ') AS name,
    CASE WHEN upper_trimmed(gender) IN ('M', 'MALE') THEN 'Male'
        WHEN upper_trimmed(gender) IN ('F', 'FEMALE') THEN 'Female' ELSE 'Unknown' END AS gender,
    trim(position, ' ') AS position, store_id, read_time(hire_date)::DATE AS hire_date,
    (2025 - year(read_time(hire_date)))::INT AS tenure_years
FROM latest
WHERE employee_id IS NOT NULL AND name IS NOT NULL
