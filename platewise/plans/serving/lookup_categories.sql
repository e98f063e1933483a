SELECT DISTINCT seq, category_id, id IS NOT NULL AS found, k.restaurant_id, k.name, is_active
FROM catalog_changes LEFT JOIN food_categories k ON id = category_id
WHERE entity = 'food' AND category_id IS NOT NULL
