SELECT id, user_id, restaurant_id, status, total_amount, coalesce(delivery_address, '') AS delivery_address,
    coalesce(special_instructions, '') AS special_instructions, created_at, updated_at
FROM food_orders
