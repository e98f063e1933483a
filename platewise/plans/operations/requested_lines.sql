-- The lines of each order request.
-- uses: order_requests
SELECT seq, ts, order_id, line_no::INTEGER AS line_no, line.food_id, line.quantity
FROM (SELECT *, unnest(line_items) AS line, generate_subscripts(line_items, 1) AS line_no FROM order_requests)
