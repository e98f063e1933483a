-- uses: authorize_requests
WITH calls AS (
    SELECT DISTINCT seq, login_seq, a.email, user_id AS claimed_id,
        regexp_extract(url_path, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}') AS target_id,
        CASE
            WHEN url_path IN ('/api/orders/' || target_id, '/api/orders/' || target_id || '/status') THEN 'order'
            WHEN url_path IN ('/api/billing/orders/' || target_id, '/api/billing/orders/' || target_id || '/finalize')
                THEN 'bill'
            WHEN url_path = '/api/billing/users/' || target_id THEN 'user'
            WHEN url_path IN (
                '/api/billing/restaurants/' || target_id, '/api/analytics/restaurants/' || target_id || '/top-foods'
            ) THEN 'restaurant'
        END AS resource
    FROM authorize_requests a JOIN access_log USING (seq)
    WHERE verdict = 'ALLOWED' AND target_id != '' AND resource IS NOT NULL
), owners (resource, target_id, owner_id) AS (
    SELECT 'order', id, user_id FROM food_orders
    UNION ALL
    SELECT 'bill', order_id, first(user_id ORDER BY created_at, id) FROM bills GROUP BY order_id
    UNION ALL
    SELECT 'user', id, id FROM user_accounts
    UNION ALL
    SELECT 'restaurant', id, owner_id FROM restaurants
)
SELECT seq, login_seq, resource, target_id, account_id, owner_id,
    CASE
        WHEN owner_id IS NULL THEN 'UNKNOWN_TARGET'
        WHEN account_id = owner_id THEN 'OWN'
        WHEN claimed_id = owner_id THEN 'IMPERSONATION'
        ELSE 'FOREIGN'
    END AS verdict
FROM calls
LEFT JOIN owners USING (resource, target_id)
LEFT JOIN (
    SELECT email, first(id ORDER BY created_at, id) AS account_id FROM user_accounts GROUP BY email
) USING (email)
