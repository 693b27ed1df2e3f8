SELECT try_cast(fields[1] AS BIGINT) AS delivery_id, try_cast(fields[2] AS BIGINT) AS order_id,
    try_cast(fields[3] AS BIGINT) AS provider_id, fields[4] AS ship_date, fields[5] AS delivery_date,
    fields[6] AS delivery_status, extract_date
FROM loaded_lines
WHERE source_name = 'deliveries'
