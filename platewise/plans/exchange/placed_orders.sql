-- The first well-formed placement of each order.
-- uses: well_formed_events
SELECT seq, event_id, event_time, body ->> '$.order_id' AS order_id, body ->> '$.user_id' AS user_id,
    body ->> '$.restaurant_id' AS restaurant_id,
    try_cast(body ->> '$.total_amount' AS DECIMAL(10, 2)) AS total_amount,
    body ->> '$.delivery_address' AS delivery_address,
    body ->> '$.special_instructions' AS special_instructions,
    try_cast(upper(body ->> '$.placed_at') AS TIMESTAMPTZ) AS placed_at, body -> '$.items[*]' AS items
FROM well_formed_events
WHERE event_type = 'order.placed'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1
