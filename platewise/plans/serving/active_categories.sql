SELECT restaurant_id,
    row_number() OVER (PARTITION BY restaurant_id ORDER BY display_order, created_at, id) AS position,
    id AS category_id, name, display_order
FROM food_categories
WHERE is_active
