WITH RECURSIVE regulars AS (
    SELECT restaurant_id, user_id FROM food_orders GROUP BY ALL HAVING count(*) >= 3
), reachable (restaurant_id, other_id) AS (
    SELECT restaurant_id, restaurant_id FROM food_orders
    UNION
    SELECT r.restaurant_id, b.restaurant_id
    FROM reachable r JOIN regulars a ON a.restaurant_id = r.other_id JOIN regulars b USING (user_id)
)
SELECT restaurant_id, min(other_id) AS market_id, count(*) AS market_size,
    (SELECT count(*) FROM regulars g WHERE g.restaurant_id = r.restaurant_id) AS regulars
FROM reachable r
GROUP BY restaurant_id
