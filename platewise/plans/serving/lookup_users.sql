-- uses: path_lookups
SELECT seq, 'id' AS lookup_by, id IS NOT NULL AS found, id AS user_id, email, user_role
FROM path_lookups LEFT JOIN user_accounts ON id = wanted
WHERE kind = 'internal' AND route = '/internal/users/'
UNION
SELECT seq, 'email', id IS NOT NULL, id, u.email, u.user_role
FROM access_log a LEFT JOIN user_accounts u ON u.email = a.email
WHERE kind = 'verify' AND a.email IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY created_at, id) = 1
