-- uses: placed_items
SELECT order_id, line_no, derived_id(['item fact', order_id, line_no::VARCHAR]) AS id, food_id, food_name,
    coalesce(food_description, '') AS food_description, quantity, unit_price, subtotal,
    placed_at AS created_at
FROM placed_items
