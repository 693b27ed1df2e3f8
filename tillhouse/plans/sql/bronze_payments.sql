SELECT try_cast(fields[1] AS BIGINT) AS payment_id, try_cast(fields[2] AS BIGINT) AS order_id,
    fields[3] AS payment_method, try_cast(fields[4] AS DECIMAL(10, 2)) AS payment_amount,
    fields[5] AS payment_time, extract_date
FROM loaded_lines
WHERE source_name = 'payments'
