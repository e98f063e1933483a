WITH RECURSIVE members AS (
    SELECT DISTINCT restaurant_id, order_id, food_id FROM order_items JOIN food_orders o ON o.id = order_id
), occurrences (restaurant_id, basket_count, order_id, ids) AS (
    SELECT restaurant_id, count(*) OVER (PARTITION BY restaurant_id), order_id, []::VARCHAR[]
    FROM members GROUP BY restaurant_id, order_id
    UNION ALL
    SELECT s.restaurant_id, basket_count, order_id, list_append(ids, food_id)
    FROM occurrences s JOIN members USING (order_id)
    WHERE len(ids) < 4 AND coalesce(food_id > ids[-1], true)
    QUALIFY count(*) OVER (PARTITION BY s.restaurant_id, ids, food_id) * 50 >= greatest(3 * 50, basket_count)
)
SELECT restaurant_id, array_to_string(ids, ',') AS food_ids, len(ids)::INTEGER AS set_size,
    count(*) AS support, basket_count
FROM occurrences
WHERE len(ids) >= 2
GROUP BY ALL
