-- uses: well_formed_events
WITH logins AS (
    SELECT body ->> '$.role' AS user_role, body ->> '$.user_id' AS user_id, event_time::DATE AS seen
    FROM well_formed_events
    WHERE event_type = 'user.login_success'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
)
SELECT user_role, day, count(*) FILTER (seen = day) AS logins,
    count(DISTINCT user_id) FILTER (seen = day) AS daily_users,
    count(DISTINCT user_id) FILTER (seen > day - 7) AS weekly_users,
    count(DISTINCT user_id) FILTER (seen > day - 30) AS monthly_users,
    count(DISTINCT user_id) - count(DISTINCT user_id) FILTER (seen < day) AS first_seen_users
FROM (SELECT DISTINCT user_role, seen AS day FROM logins) JOIN logins USING (user_role)
WHERE seen <= day
GROUP BY user_role, day
