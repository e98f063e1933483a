WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY food_id) AS baskets
    FROM (SELECT DISTINCT order_id, food_id FROM order_items)
), pairs AS (
    SELECT a.food_id, b.food_id AS partner_id, a.baskets, b.baskets AS partner_baskets,
        count(*) AS pair_orders
    FROM members a JOIN members b ON a.order_id = b.order_id AND a.food_id != b.food_id
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT food_id, (row_number() OVER ranking)::INTEGER AS position, partner_id, pair_orders,
    pair_orders / baskets AS confidence,
    confidence / (partner_baskets / (SELECT count(DISTINCT order_id) FROM members)) AS lift
FROM pairs
WINDOW ranking AS (PARTITION BY food_id ORDER BY pair_orders DESC, partner_id)
QUALIFY position <= 5
