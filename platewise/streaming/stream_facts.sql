-- uses: order_versions, placed_items, bill_versions
SELECT fact_table, strftime(created_at, '%Y%m')::INTEGER AS month, count(*) AS row_count,
    count(DISTINCT order_id) AS entity_count, sum(amount)::DECIMAL(20, 2) AS amount
FROM (
    SELECT 'order_facts' AS fact_table, created_at, order_id, if(version_no = 1, total_amount, 0) AS amount
    FROM order_versions
    UNION ALL SELECT 'order_item_facts', placed_at, order_id, subtotal FROM placed_items
    UNION ALL SELECT 'bill_facts', generated_at, bill_id, if(version_no = 1, total_amount, 0)
    FROM bill_versions
)
GROUP BY ALL
