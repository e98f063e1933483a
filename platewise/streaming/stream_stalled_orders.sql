-- uses: placed_orders, status_updates
SELECT o.order_id, restaurant_id, deadline,
    coalesce(last(new_status ORDER BY u.event_time, u.event_id), 'PENDING') AS last_status
FROM (SELECT *, placed_at + INTERVAL 45 MINUTE AS deadline FROM placed_orders) o
LEFT JOIN status_updates u ON u.order_id = o.order_id AND u.event_time <= deadline
WHERE deadline < (SELECT max(placed_at) FROM placed_orders)
GROUP BY ALL
HAVING count(*) FILTER (new_status IN ('READY', 'DELIVERED_TO_SERVICE', 'COMPLETED', 'CANCELLED')) = 0
