SELECT payment_id, order_id, trim(payment_method, ' ') AS payment_method, payment_amount,
    read_time(payment_time) AS payment_time
FROM bronze_payments
WHERE payment_id IS NOT NULL AND payment_amount > 0 AND order_id IS NOT NULL AND payment_method IS NOT NULL
