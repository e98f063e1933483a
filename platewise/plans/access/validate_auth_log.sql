SELECT DISTINCT seq, kind,
    CASE
        WHEN coalesce(user_role, '') NOT IN ('user', 'rest', 'kitch') THEN 'INVALID_ROLE'
        WHEN email IS NULL OR length(email) > 255 OR NOT regexp_full_match(
            email || '.',
            '[[:alnum:].!#$%&''*+/=?^_`{|}~-]{1,64}@([[:alnum:]]([[:alnum:]-]{0,61}[[:alnum:]])?\.)+'
        ) THEN 'INVALID_EMAIL'
        WHEN coalesce(length(code), 0) != 6 THEN 'INVALID_CODE_LENGTH'
        ELSE 'OK'
    END AS verdict
FROM access_log
WHERE kind IN ('issue', 'verify')
