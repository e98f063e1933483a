-- uses: place_orders, lines_priced_as_of
SELECT o.order_id, c.line_no, r.user_id, r.restaurant_id, r.ts AS placed_at, c.food_id, c.quantity,
    c.unit_price AS charged_price, d.unit_price AS due_price,
    CASE
        WHEN NOT d.is_available THEN 'FOOD_UNAVAILABLE'
        WHEN c.unit_price > d.unit_price THEN 'OVERCHARGED'
        ELSE 'UNDERCHARGED'
    END AS reason,
    if(d.is_available, d.subtotal - c.subtotal, NULL)::DECIMAL(10, 2) AS difference
FROM place_orders o
JOIN order_requests r ON r.seq = o.seq
JOIN price_order_lines c ON c.seq = o.seq
JOIN lines_priced_as_of d ON d.seq = c.seq AND d.line_no = c.line_no
WHERE o.verdict = 'OK' AND (NOT d.is_available OR c.unit_price != d.unit_price)
