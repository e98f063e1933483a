-- uses: placed_orders, placed_items
SELECT order_id, derived_id(['ticket', order_id]) AS ticket_id, o.restaurant_id, user_id, 'NEW' AS status,
    count(line_no)::INTEGER AS line_count, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
    coalesce(string_agg(food_name, ', ' ORDER BY line_no), '') AS food_names, special_instructions,
    event_time AS created_at
FROM placed_orders o LEFT JOIN placed_items USING (order_id)
GROUP BY ALL
