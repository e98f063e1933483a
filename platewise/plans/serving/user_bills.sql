SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id) AS position,
    id AS bill_id, order_id, status, total_amount, payment_method, created_at
FROM bills
