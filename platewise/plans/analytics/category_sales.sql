WITH sales AS (
    SELECT o.restaurant_id, strftime(o.created_at, '%Y%m')::INTEGER AS month,
        coalesce(c.name, 'UNKNOWN') AS category_name, count(DISTINCT o.id) AS order_count,
        sum(quantity)::BIGINT AS total_quantity, sum(subtotal)::DECIMAL(20, 2) AS total_revenue
    FROM order_items i
    JOIN food_orders o ON o.id = i.order_id
    LEFT JOIN foods f ON f.id = i.food_id
    LEFT JOIN food_categories c ON c.id = f.category_id
    GROUP BY ALL
)
SELECT *, total_revenue::DOUBLE
    / nullif(sum(total_revenue) OVER (PARTITION BY restaurant_id, month), 0)::DOUBLE AS revenue_share
FROM sales
