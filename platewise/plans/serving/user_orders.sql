SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id) AS position,
    id AS order_id, restaurant_id, status, total_amount, created_at
FROM food_orders
