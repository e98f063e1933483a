-- uses: accepted_catalog_changes
WITH steps AS (
    SELECT *, row_number() OVER (PARTITION BY entity, id ORDER BY turn)::INTEGER AS version_no
    FROM (
        SELECT 0 AS turn, 0 AS run_no, updated_at AS ts, * FROM (
            SELECT 'restaurant' AS entity, * FROM restaurants
            UNION ALL BY NAME
            SELECT 'category' AS entity, * FROM food_categories
            UNION ALL BY NAME
            SELECT 'food' AS entity, * RENAME (is_available AS is_active) FROM foods
        )
        UNION ALL BY NAME
        SELECT *, target_id AS id, op != 'delete' AS is_active,
            1 + (ts >= TIMESTAMPTZ '2025-02-03')::INTEGER + (ts >= TIMESTAMPTZ '2025-02-05')::INTEGER AS run_no
        FROM accepted_catalog_changes
    )
), versions AS (
    SELECT entity, id, version_no, run_no, seq, ts AS valid_from, lead(ts) OVER so_far AS valid_to,
        bool_and(is_active) OVER so_far AS is_active,
        max(version_no) FILTER (op IS DISTINCT FROM 'delete') OVER so_far AS written_in
    FROM steps
    WINDOW so_far AS (PARTITION BY entity, id ORDER BY version_no)
)
SELECT v.* EXCLUDE (is_active, written_in),
    CASE v.entity WHEN 'restaurant' THEN owner_id WHEN 'category' THEN restaurant_id ELSE category_id END AS parent_id,
    name, description, if(v.entity = 'food', price, NULL) AS price, v.is_active
FROM versions v JOIN steps s ON s.entity = v.entity AND s.id = v.id AND s.version_no = written_in
