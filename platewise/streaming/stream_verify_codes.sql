-- uses: validate_auth_log, verify_codes
SELECT email, count(*) FILTER (kind = 'issue') AS issued, count(*) FILTER (outcome = 'OK') AS succeeded,
    count(*) FILTER (outcome = 'INVALID_CODE') AS wrong,
    count(*) FILTER (outcome = 'NOT_FOUND_OR_EXPIRED') AS without_code,
    max(ts) FILTER (outcome = 'OK') AS last_success_at
FROM validate_auth_log
JOIN (SELECT DISTINCT seq, ts, email FROM access_log) USING (seq)
LEFT JOIN verify_codes USING (seq, email)
WHERE verdict = 'OK'
GROUP BY email
