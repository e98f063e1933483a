SELECT category_id, row_number() OVER (PARTITION BY category_id ORDER BY name, id) AS position,
    id AS food_id, name, price
FROM foods
WHERE is_available
