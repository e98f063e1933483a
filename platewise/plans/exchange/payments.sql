-- The first delivery of each well-formed payment event.
-- uses: well_formed_events
SELECT event_id, event_time, body ->> '$.bill_id' AS bill_id, body ->> '$.order_id' AS order_id,
    body ->> '$.payment_method' AS payment_method,
    try_cast(upper(body ->> '$.paid_at') AS TIMESTAMPTZ) AS paid_at
FROM well_formed_events
WHERE event_type = 'bill.paid'
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
