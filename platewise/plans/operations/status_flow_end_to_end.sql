-- uses: latest_orders, status_events
WITH added AS (
    SELECT msg_key AS order_id, max(event_time) AS event_time,
        last(new_status ORDER BY event_time, seq) AS status
    FROM status_events GROUP BY ALL
), statuses AS (
    SELECT o.status AS before,
        if(a.event_time >= o.updated_at OR version_count = 1, a.status, NULL) AS changed
    FROM latest_orders o LEFT JOIN added a USING (order_id)
)
SELECT status, count(*) FILTER (is_before) AS count_before, count(*) FILTER (NOT is_before) AS count_after
FROM (
    SELECT unnest([before, coalesce(changed, before)]) AS status, unnest([true, false]) AS is_before
    FROM statuses
)
GROUP BY status
