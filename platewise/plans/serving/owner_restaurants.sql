SELECT owner_id, row_number() OVER (PARTITION BY owner_id ORDER BY created_at DESC, id) AS position,
    id AS restaurant_id, name, is_active, created_at
FROM restaurants
