SELECT restaurant_id, row_number() OVER (PARTITION BY restaurant_id ORDER BY name, id) AS position,
    id AS food_id, category_id, name, price
FROM foods
WHERE is_available
