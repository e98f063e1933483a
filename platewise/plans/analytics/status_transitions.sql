-- uses: order_versions
SELECT a.status AS from_status, b.status AS to_status, count(*) AS transitions,
    count(DISTINCT a.order_id) AS order_count,
    sum(epoch_us(b.updated_at) - epoch_us(a.updated_at))::DOUBLE / count(*) / 1000000 AS mean_seconds
FROM order_versions a JOIN order_versions b ON b.order_id = a.order_id AND b.version_no = a.version_no + 1
GROUP BY ALL
