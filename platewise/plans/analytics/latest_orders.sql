-- uses: order_versions
SELECT DISTINCT ON (order_id) order_id, user_id, restaurant_id, status, total_amount, created_at, updated_at,
    version_no::BIGINT AS version_count
FROM order_versions
ORDER BY order_id, version_no DESC
