-- uses: typed_messages, well_formed_events
SELECT seq,
    CASE
        WHEN m.payload IS NULL THEN 'NO_PAYLOAD'
        WHEN m.doc IS NULL THEN 'BAD_JSON'
        WHEN m.event_type IS NULL THEN 'NO_TYPE'
        WHEN NOT (topic = 'order.events' AND m.event_type IN ('order.placed', 'order.status_updated')
            OR topic = 'bill.events' AND m.event_type IN ('bill.generated', 'bill.paid')) THEN 'IGNORED'
        WHEN e.event_type IS NULL THEN 'BAD_FIELDS'
        ELSE 'OK'
    END AS outcome,
    m.event_type, e.event_id, e.body ->> '$.order_id' AS order_id, e.event_time
FROM typed_messages m LEFT JOIN well_formed_events e USING (seq)
WHERE topic IN ('order.events', 'bill.events')
