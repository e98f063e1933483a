-- Each request whose path ends in a UUID, once, with that id and the path before it.
SELECT DISTINCT seq, kind, http_method, user_id AS asker, left(url_path, -36) AS route,
    right(url_path, 36) AS wanted
FROM access_log
WHERE regexp_full_match(right(url_path, 36), '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
