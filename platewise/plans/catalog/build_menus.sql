WITH sections AS (
    SELECT *, row_number() OVER (PARTITION BY restaurant_id ORDER BY display_order, created_at, id) AS place
    FROM food_categories WHERE is_active
), dishes AS (
    SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY name, id) AS place
    FROM foods WHERE is_available
)
SELECT r.id AS restaurant_id, coalesce(s.place, 0)::INTEGER AS category_position,
    coalesce(d.place, 0)::INTEGER AS food_position, r.name AS restaurant_name, s.id AS category_id,
    s.name AS category_name, d.id AS food_id, d.name AS food_name, d.price
FROM restaurants r LEFT JOIN sections s ON s.restaurant_id = r.id LEFT JOIN dishes d ON d.category_id = s.id
