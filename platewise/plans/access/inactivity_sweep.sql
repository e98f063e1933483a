WITH marked AS (
    SELECT *, is_active AND last_verified_at < TIMESTAMPTZ '2025-01-14 22:00:00Z' AS deactivated
    FROM user_accounts
)
SELECT id, email, is_active AND NOT deactivated AS is_active, last_verified_at,
    if(deactivated, TIMESTAMPTZ '2025-01-15 00:00:00Z', updated_at) AS updated_at, deactivated
FROM marked
