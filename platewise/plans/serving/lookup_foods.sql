WITH pieces AS (
    SELECT seq, trim(unnest(string_split(if(prefix(query_string, 'ids='), query_string[5:], ''), ',')), ' ')
        AS piece
    FROM access_log WHERE kind = 'internal' AND url_path = '/internal/foods'
), checked AS (
    SELECT *, bool_and(regexp_full_match(piece, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}'))
        OVER (PARTITION BY seq) AS is_valid
    FROM pieces
)
SELECT DISTINCT seq, if(is_valid, piece, '') AS food_id,
    CASE WHEN NOT is_valid THEN 'BAD_REQUEST' WHEN id IS NULL THEN 'NOT_FOUND' ELSE 'FOUND' END AS outcome,
    name, price, is_available
FROM checked LEFT JOIN foods ON id = if(is_valid, piece, NULL)
