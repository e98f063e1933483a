-- uses: changed_catalog
SELECT id, owner_id, name, description, address, phone, is_active, created_at, updated_at
FROM changed_catalog
WHERE entity = 'restaurant'
