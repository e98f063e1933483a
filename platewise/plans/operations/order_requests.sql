-- Each request to place an order, once.
SELECT DISTINCT seq, ts, target_id AS order_id, user_id, restaurant_id, line_items
FROM order_commands
WHERE kind = 'place'
