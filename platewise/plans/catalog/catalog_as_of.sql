-- uses: catalog_history
SELECT entity, id, version_no, valid_from, parent_id, name, description, price, is_active
FROM catalog_history
LEFT JOIN (
    SELECT 'restaurant' AS entity, id, created_at FROM restaurants
    UNION ALL
    SELECT 'category', id, created_at FROM food_categories
    UNION ALL
    SELECT 'food', id, created_at FROM foods
) USING (entity, id)
WHERE valid_from <= TIMESTAMPTZ '2025-02-04' OR seq IS NULL AND created_at <= TIMESTAMPTZ '2025-02-04'
QUALIFY version_no = max(version_no) OVER (PARTITION BY entity, id)
