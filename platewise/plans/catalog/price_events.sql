-- Every delivery of a food's price.
-- uses: well_formed_events
SELECT seq, payload, event_time, body ->> '$.food_id' AS food_id,
    try_cast(body ->> '$.price' AS DECIMAL(10, 2)) AS price
FROM well_formed_events
WHERE event_type IN ('menu.food_created', 'menu.food_updated')
