-- uses: validate_catalog_changes
WITH changes AS (
    SELECT c.*, v.verdict AS screened, row_number() OVER (ORDER BY ts, seq) AS turn
    FROM (SELECT DISTINCT * FROM catalog_changes) c JOIN validate_catalog_changes v USING (seq)
), known_restaurants AS (
    SELECT id, arg_min(owner_id, turn) AS owner_id, min(turn) AS turn
    FROM (
        SELECT id, owner_id, 0 AS turn FROM restaurants
        UNION ALL
        SELECT target_id, owner_id, turn FROM changes
        WHERE entity = 'restaurant' AND op = 'create' AND screened = 'OK'
    ) GROUP BY id
), owned AS (
    SELECT c.*, r.id IS NOT NULL AS has_restaurant, coalesce(r.owner_id = c.owner_id, false) AS is_owner
    FROM changes c
    LEFT JOIN known_restaurants r
        ON r.id = if(entity = 'restaurant', target_id, restaurant_id) AND r.turn < c.turn
), known_categories AS (
    SELECT id, arg_min(restaurant_id, turn) AS restaurant_id, min(turn) AS turn
    FROM (
        SELECT id, restaurant_id, 0 AS turn FROM food_categories
        UNION ALL
        SELECT target_id, restaurant_id, turn FROM owned
        WHERE entity = 'category' AND op = 'create' AND screened = 'OK' AND is_owner
    ) GROUP BY id
), filed AS (
    SELECT c.*, coalesce(k.restaurant_id = c.restaurant_id, false) AS has_category
    FROM owned c LEFT JOIN known_categories k ON k.id = category_id AND k.turn < c.turn
), known_foods AS (
    SELECT id, arg_min(restaurant_id, turn) AS restaurant_id, min(turn) AS turn
    FROM (
        SELECT id, restaurant_id, 0 AS turn FROM foods
        UNION ALL
        SELECT target_id, restaurant_id, turn FROM filed
        WHERE entity = 'food' AND op = 'create' AND screened = 'OK' AND is_owner AND has_category
    ) GROUP BY id
), targets AS (
    SELECT 'category' AS entity, * FROM known_categories UNION ALL SELECT 'food', * FROM known_foods
)
SELECT seq, c.entity, op, target_id,
    CASE
        WHEN screened IN ('BAD_REQUEST', 'INVALID_NAME') THEN screened
        WHEN c.entity = 'restaurant' AND op = 'create' THEN if(has_restaurant, 'DUPLICATE_ID', screened)
        WHEN NOT is_owner THEN 'FORBIDDEN'
        WHEN c.entity = 'restaurant' THEN screened
        WHEN c.entity = 'food' AND op != 'delete' AND NOT has_category THEN 'BAD_CATEGORY'
        WHEN op = 'create' THEN if(t.id IS NULL, screened, 'DUPLICATE_ID')
        WHEN t.id IS NULL THEN 'NOT_FOUND'
        WHEN t.restaurant_id != c.restaurant_id THEN 'FORBIDDEN'
        ELSE screened
    END AS verdict
FROM filed c LEFT JOIN targets t ON t.entity = c.entity AND t.id = target_id AND t.turn < c.turn
