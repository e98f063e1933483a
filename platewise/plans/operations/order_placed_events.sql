-- uses: placed_orders
WITH nested AS (
    SELECT order_id AS id, count(*) AS lines, string_agg(food_name, ', ' ORDER BY line_no, i.id) AS names,
        list({
            food_id: food_id, food_name: food_name, food_description: food_description, quantity: quantity,
            unit_price: unit_price::VARCHAR, subtotal: subtotal::VARCHAR
        } ORDER BY line_no, i.id) AS items
    FROM order_items i GROUP BY order_id
)
SELECT id AS msg_key, user_id, restaurant_id, total_amount, special_instructions, created_at AS placed_at,
    coalesce(lines, 0)::INTEGER AS line_count, coalesce(names, '') AS food_names,
    to_json({
        event_id: derived_id(['event:order.placed', id]), event_type: 'order.placed',
        timestamp: rfc_3339(created_at),
        data: {
            order_id: id, user_id: user_id, restaurant_id: restaurant_id, total_amount: total_amount::VARCHAR,
            items: coalesce(items, []), delivery_address: delivery_address,
            special_instructions: special_instructions, placed_at: rfc_3339(created_at)
        }
    })::VARCHAR AS payload
FROM food_orders LEFT JOIN nested USING (id)
WHERE id NOT IN (SELECT order_id FROM placed_orders)
