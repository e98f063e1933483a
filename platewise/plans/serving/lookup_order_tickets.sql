-- uses: path_lookups
SELECT seq, wanted AS order_id, count(id) OVER (PARTITION BY seq) AS ticket_count, id AS ticket_id,
    restaurant_id, status, items_json, special_instructions, updated_at
FROM path_lookups LEFT JOIN kitchen_tickets t ON t.order_id = wanted
WHERE kind = 'call' AND http_method = 'GET' AND route = '/api/orders/'
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY created_at, id) = 1
