-- uses: gateway_calls, authorize_requests
SELECT
    CASE
        WHEN prefix(url_path, '/api/auth') THEN 'auth'
        WHEN regexp_matches(url_path, '^/api/(restaurants|categories|foods)') THEN 'restaurant'
        WHEN prefix(url_path, '/api/orders') THEN 'order'
        WHEN prefix(url_path, '/api/kitchen') THEN 'kitchen'
        WHEN prefix(url_path, '/api/billing') THEN 'billing'
        WHEN prefix(url_path, '/api/analytics') THEN 'analytics'
        ELSE 'none'
    END AS service,
    date_trunc('hour', ts) AS hour_start, count(*) AS calls,
    count(*) FILTER (verdict NOT IN ('PUBLIC', 'ALLOWED')) AS refused,
        count(DISTINCT email) AS signed_in_users
FROM gateway_calls JOIN authorize_requests USING (seq)
GROUP BY ALL
