-- uses: changed_catalog
SELECT id, restaurant_id, name, description, coalesce(display_order, 0) AS display_order, is_active,
    created_at, updated_at
FROM changed_catalog
WHERE entity = 'category'
