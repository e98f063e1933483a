-- uses: placed_items, price_events
WITH listings AS (
    SELECT food_id, event_time, arg_max(price, seq) AS price FROM price_events GROUP BY ALL
)
SELECT order_id, line_no, i.food_id, unit_price, price AS listed_price, event_time AS listed_at,
    CASE WHEN price IS NULL THEN 'NO_PRICE' WHEN price = unit_price THEN 'MATCH' ELSE 'DIFFERENT'
    END AS verdict
FROM placed_items i ASOF LEFT JOIN listings l ON l.food_id = i.food_id AND placed_at >= event_time
