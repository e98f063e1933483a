-- uses: latest_bills
SELECT coalesce(t.id, l.bill_id) AS bill_id,
    CASE
        WHEN l.bill_id IS NULL THEN 'ONLY_TABLE'
        WHEN t.id IS NULL THEN 'ONLY_LOG'
        WHEN t.total_amount != l.total_amount THEN 'AMOUNT_DIFFERS'
        WHEN t.status != l.status THEN 'STATUS_DIFFERS'
        WHEN t.payment_method IS DISTINCT FROM nullif(l.payment_method, '') THEN 'METHOD_DIFFERS'
    END AS problem,
    t.status AS table_status, l.status AS log_status, t.payment_method AS table_method,
    nullif(l.payment_method, '') AS log_method, t.total_amount AS table_amount, l.total_amount AS log_amount
FROM bills t FULL JOIN latest_bills l ON l.bill_id = t.id
WHERE problem IS NOT NULL
