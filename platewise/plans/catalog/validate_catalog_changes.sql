SELECT DISTINCT seq, entity, op, target_id,
    CASE
        WHEN entity NOT IN ('restaurant', 'category', 'food') OR op NOT IN ('create', 'update', 'delete')
            OR owner_id IS NULL THEN 'BAD_REQUEST'
        WHEN op = 'delete' THEN 'OK'
        WHEN name IS NULL OR entity = 'food' AND (price IS NULL OR category_id IS NULL) THEN 'BAD_REQUEST'
        WHEN length(name) NOT BETWEEN 1 AND 255 THEN 'INVALID_NAME'
        WHEN entity = 'restaurant' AND length(phone) > 20 THEN 'INVALID_PHONE'
        WHEN entity = 'food' AND price < 0 THEN 'INVALID_PRICE'
        ELSE 'OK'
    END AS verdict
FROM catalog_changes
