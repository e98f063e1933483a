-- uses: placed_orders
SELECT restaurant_id, sum(total_amount)::DECIMAL(20, 2) AS total_revenue, count(*) AS total_orders,
    exact_mean(total_amount) AS average_order_value
FROM placed_orders
WHERE placed_at::DATE BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY restaurant_id
