SELECT id AS ticket_id, row_number() OVER (ORDER BY created_at DESC, id) AS position,
    row_number() OVER (PARTITION BY status ORDER BY created_at DESC, id) AS status_position,
    order_id, restaurant_id, status, created_at
FROM kitchen_tickets
