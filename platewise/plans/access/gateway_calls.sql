-- Each call once, with the verdict that needs no session or else its token.
SELECT DISTINCT seq, ts, url_path,
    CASE
        WHEN prefix(url_path, '/api/auth') OR suffix(url_path, '/health') THEN 'PUBLIC'
        WHEN auth_header IS NULL THEN 'MISSING_HEADER'
        WHEN NOT prefix(auth_header, 'Bearer ') THEN 'BAD_HEADER'
    END AS screened,
    if(screened IS NULL, regexp_replace(auth_header, '^(Bearer )+', ''), NULL) AS token
FROM access_log
WHERE kind = 'call'
