-- uses: login_attempts
WITH marked AS (
    SELECT *, ts >= lag(ts) OVER (PARTITION BY email ORDER BY ts, seq) + INTERVAL 300 SECOND AS after_pause
    FROM login_attempts WHERE outcome IN ('INVALID_CODE', 'NOT_FOUND_OR_EXPIRED')
)
SELECT email, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS failures,
    count(*) FILTER (outcome = 'INVALID_CODE') AS wrong_codes
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY email ORDER BY ts, seq) AS burst FROM marked)
GROUP BY email, burst
HAVING count(*) >= 5
