WITH dated AS (
    SELECT *, min(created_at::DATE) OVER (PARTITION BY user_id) AS joined FROM food_orders
), months AS (
    SELECT strftime(joined, '%Y%m')::INTEGER AS cohort_month,
        date_diff('month', joined, created_at::DATE)::INTEGER AS months_since,
        count(DISTINCT user_id) AS active_users, sum(total_amount)::DECIMAL(20, 2) AS total_revenue
    FROM dated GROUP BY ALL
)
SELECT cohort_month, months_since, max(active_users) OVER (PARTITION BY cohort_month) AS cohort_size,
    active_users, total_revenue, active_users / cohort_size AS retention
FROM months
