SELECT restaurant_id, row_number() OVER (PARTITION BY restaurant_id ORDER BY created_at DESC, id) AS position,
    id AS bill_id, order_id, status, total_amount, paid_at, created_at
FROM bills
