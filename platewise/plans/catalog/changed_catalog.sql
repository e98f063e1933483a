-- The rows of all three catalog tables after the accepted changes.
-- uses: accepted_catalog_changes
WITH history AS (
    SELECT 'restaurant' AS entity, 0 AS turn, * FROM restaurants
    UNION ALL BY NAME
    SELECT 'category' AS entity, 0 AS turn, * FROM food_categories
    UNION ALL BY NAME
    SELECT 'food' AS entity, 0 AS turn, * RENAME (is_available AS is_active) FROM foods
    UNION ALL BY NAME
    SELECT *, target_id AS id, op != 'delete' AS is_active, ts AS created_at, ts AS updated_at
    FROM accepted_catalog_changes
)
SELECT * REPLACE (
    bool_and(is_active) OVER whole AS is_active,
    arg_min(created_at, turn) OVER whole AS created_at,
    arg_max(updated_at, turn) OVER whole AS updated_at
)
FROM history
WINDOW whole AS (PARTITION BY entity, id)
QUALIFY turn = max(turn) FILTER (op IS DISTINCT FROM 'delete') OVER whole
