-- uses: order_lifecycle, ticket_lifecycle, settle_bills
WITH verdicts AS (
    SELECT 'order' AS entity, id, seq, verdict, status_after, updated_at
    FROM order_lifecycle JOIN food_orders ON id = order_id
    UNION ALL
    SELECT 'ticket', id, seq, verdict, status_after, updated_at
    FROM ticket_lifecycle JOIN kitchen_tickets ON id = ticket_id
    UNION ALL
    SELECT 'bill', id, seq, verdict, s.status, updated_at FROM settle_bills s JOIN bills ON id = bill_id
)
SELECT entity, id, last(status_after ORDER BY ts, seq) AS status,
    count(*) FILTER (verdict = 'OK') AS accepted,
    count(*) FILTER (verdict != 'OK') AS refused,
    coalesce(max(ts) FILTER (verdict = 'OK'), max(updated_at)) AS updated_at
FROM verdicts JOIN (SELECT DISTINCT seq, ts FROM order_commands) USING (seq)
GROUP BY entity, id
