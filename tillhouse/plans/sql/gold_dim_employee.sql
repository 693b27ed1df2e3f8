SELECT row_number() OVER (ORDER BY employee_id) AS employee_key, * RENAME (name AS employee_name)
FROM silver_employees
