-- uses: price_order_lines
WITH lines AS (
    SELECT * FROM price_order_lines WHERE food_id IS NOT NULL
), faults AS (
    SELECT seq, order_id, 1 AS rank, 'FOOD_NOT_FOUND' AS reason, list(food_id ORDER BY line_no) AS culprits
    FROM lines WHERE food_name IS NULL GROUP BY seq, order_id
    UNION ALL
    SELECT seq, order_id, 2, 'DUPLICATE_FOOD', list(food_id ORDER BY food_id)
    FROM (SELECT seq, order_id, food_id FROM lines GROUP BY ALL HAVING count(*) > 1) GROUP BY seq, order_id
    UNION ALL
    SELECT seq, order_id, 3, 'FOOD_UNAVAILABLE', list(food_name ORDER BY food_name)
    FROM lines WHERE NOT is_available GROUP BY seq, order_id
)
SELECT seq, order_id, reason, len(culprits)::INTEGER AS food_count, array_to_string(culprits, ', ') AS detail
FROM faults
QUALIFY rank = min(rank) OVER (PARTITION BY seq)
