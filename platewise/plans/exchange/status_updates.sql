-- The first delivery of each well-formed status event.
-- uses: well_formed_events
SELECT event_id, event_time, body ->> '$.order_id' AS order_id, body ->> '$.new_status' AS new_status
FROM well_formed_events
WHERE event_type = 'order.status_updated'
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
