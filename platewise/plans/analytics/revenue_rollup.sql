WITH sales AS (
    SELECT coalesce(r.owner_id, 'UNKNOWN') AS owner, o.restaurant_id AS seller,
        strftime(o.created_at, '%Y%m')::INTEGER AS period, user_id, total_amount
    FROM food_orders o LEFT JOIN restaurants r ON r.id = o.restaurant_id
)
SELECT
    CASE grouping(owner, seller, period)
        WHEN 0 THEN 'month' WHEN 1 THEN 'restaurant' WHEN 3 THEN 'owner' ELSE 'platform'
    END AS level,
    coalesce(owner, 'ALL') AS owner_id, coalesce(seller, 'ALL') AS restaurant_id,
        coalesce(period, 0) AS month,
    count(*) AS total_orders, count(DISTINCT user_id) AS customers,
    sum(total_amount)::DECIMAL(20, 2) AS total_revenue, exact_mean(total_amount) AS average_order_value
FROM sales
GROUP BY ROLLUP (owner, seller, period)
HAVING count(*) > 0
