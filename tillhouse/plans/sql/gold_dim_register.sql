SELECT row_number() OVER (ORDER BY register_id) AS register_key, *
FROM silver_registers
