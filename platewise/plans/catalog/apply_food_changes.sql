-- uses: changed_catalog
SELECT id, restaurant_id, category_id, name, description, price, is_active AS is_available, created_at,
    updated_at
FROM changed_catalog
WHERE entity = 'food'
