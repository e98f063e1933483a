-- uses: path_lookups
WITH asked AS (
    SELECT wanted AS id, count(*) AS calls, max(ts) AS last_ts
    FROM path_lookups JOIN (SELECT DISTINCT seq, ts FROM access_log) USING (seq)
    WHERE kind = 'internal' AND route = '/internal/users/'
    GROUP BY wanted
)
SELECT id,
    CASE
        WHEN email IS NULL THEN 'NOT_FOUND'
        WHEN calls IS NULL THEN 'KEPT'
        WHEN NOT u.is_active THEN 'ALREADY_INACTIVE'
        ELSE 'DEACTIVATED'
    END AS outcome,
    coalesce(calls, 0) AS requests, email, if(outcome = 'DEACTIVATED', false, u.is_active) AS is_active,
    last_verified_at, if(outcome IN ('NOT_FOUND', 'KEPT'), u.updated_at, last_ts) AS updated_at
FROM user_accounts u FULL JOIN asked USING (id)
