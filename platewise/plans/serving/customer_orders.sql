-- uses: exported_rows AS stored_rows, exported_lines AS stored_lines
SELECT o.user_id, row_number() OVER (PARTITION BY o.user_id ORDER BY o.created_at DESC, o.id) AS position,
    o.order_id, o.restaurant_id, o.status, o.total_amount, o.created_at, coalesce(lines, 0)::INTEGER AS line_count,
    coalesce(names, '') AS food_names, t.status AS ticket_status, b.status AS bill_status,
    b.total_amount AS bill_total, b.payment_method, b.paid_at
FROM stored_rows o
LEFT JOIN (
    SELECT order_id, count(*) AS lines, string_agg(food_name, ', ' ORDER BY created_at, line_no, id) AS names
    FROM stored_lines GROUP BY order_id
) l ON l.order_id = o.id
LEFT JOIN stored_rows t ON t.order_id = o.id AND t.entity = 'ticket' AND t.is_oldest
LEFT JOIN stored_rows b ON b.order_id = o.id AND b.entity = 'bill' AND b.is_oldest
WHERE o.entity = 'order'
