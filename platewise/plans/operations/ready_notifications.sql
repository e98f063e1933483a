-- uses: ticket_lifecycle
SELECT seq, ticket_id, t.order_id, u.email, coalesce(r.name, 'Restaurant') AS restaurant_name, ts AS ready_at
FROM ticket_lifecycle
JOIN (SELECT DISTINCT seq, ts FROM order_commands) USING (seq)
JOIN kitchen_tickets t ON t.id = ticket_id
JOIN user_accounts u ON u.id = t.user_id
LEFT JOIN restaurants r ON r.id = t.restaurant_id
WHERE verdict = 'OK' AND status_after = 'READY'
