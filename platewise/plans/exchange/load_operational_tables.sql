SELECT table_name, strftime(created_at, '%Y%m')::INTEGER AS month, count(*) AS row_count, min(id) AS min_id,
    max(id) AS max_id, max(created_at) AS last_created_at, sum(amount)::DECIMAL(20, 2) AS amount
FROM (
    SELECT 'foods' AS table_name, id, created_at, price AS amount FROM foods
    UNION ALL SELECT 'user_accounts', id, created_at, NULL FROM user_accounts
    UNION ALL SELECT 'restaurants', id, created_at, NULL FROM restaurants
    UNION ALL SELECT 'food_categories', id, created_at, NULL FROM food_categories
    UNION ALL SELECT 'food_orders', id, created_at, total_amount FROM food_orders
    UNION ALL SELECT 'order_items', id, created_at, subtotal FROM order_items
    UNION ALL SELECT 'kitchen_tickets', id, created_at, NULL FROM kitchen_tickets
    UNION ALL SELECT 'bills', id, created_at, total_amount FROM bills
)
GROUP BY ALL
