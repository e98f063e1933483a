-- uses: login_attempts
WITH successes AS (
    SELECT email, first(user_role ORDER BY ts, seq) AS first_role, min(ts) AS first_ts, max(ts) AS last_ts,
        1 AS seniority
    FROM login_attempts WHERE outcome = 'OK' GROUP BY email
)
SELECT email, coalesce(u.id, derived_id(['user', email])) AS id, coalesce(user_role, first_role) AS user_role,
    coalesce(is_active, true) AS is_active, coalesce(last_ts, last_verified_at) AS last_verified_at,
    coalesce(created_at, first_ts) AS created_at, coalesce(last_ts, updated_at) AS updated_at,
    u.id IS NULL AS is_new
FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY created_at, id) AS seniority FROM user_accounts) u
FULL JOIN successes USING (email, seniority)
