-- uses: login_attempts
SELECT a.seq, a.session_id, a.email, a.ts AS valid_from,
    coalesce(min(l.ts), a.ts + INTERVAL 7200 SECOND) AS valid_to,
    if(min(l.ts) IS NULL, 'EXPIRED', 'LOGOUT') AS end_reason
FROM login_attempts a
LEFT JOIN (SELECT * FROM access_log WHERE kind = 'logout') l
    ON l.session_id = a.session_id AND l.ts >= a.ts AND l.ts < a.ts + INTERVAL 7200 SECOND
WHERE outcome = 'OK' AND a.session_id IS NOT NULL
    AND a.email NOT IN (SELECT email FROM user_accounts WHERE NOT is_active)
GROUP BY a.seq, a.session_id, a.email, a.ts
