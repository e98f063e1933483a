-- Each login attempt with its outcome and the issue that it met.
-- uses: validate_auth_log
WITH history AS (
    SELECT *, lag({kind: kind, seq: seq, ts: ts, code: code})
        OVER (PARTITION BY email, verdict ORDER BY ts, seq) AS prior
    FROM (SELECT DISTINCT * FROM access_log) JOIN validate_auth_log USING (seq, kind)
)
SELECT seq, ts, email, user_role, session_id,
    CASE
        WHEN verdict != 'OK' THEN 'MALFORMED'
        WHEN prior.kind IS DISTINCT FROM 'issue' OR ts >= prior.ts + INTERVAL 300 SECOND
            THEN 'NOT_FOUND_OR_EXPIRED'
        WHEN prior.code != code THEN 'INVALID_CODE'
        ELSE 'OK'
    END AS outcome,
    if(outcome IN ('OK', 'INVALID_CODE'), prior.seq, NULL) AS issue_seq
FROM history
WHERE kind = 'verify'
