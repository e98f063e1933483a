-- uses: placed_orders
SELECT coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS total_revenue, count(*) AS total_orders,
    coalesce(exact_mean(total_amount), 0)::DECIMAL(14, 6) AS average_order_value
FROM placed_orders
