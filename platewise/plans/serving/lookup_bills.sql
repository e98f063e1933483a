-- uses: path_lookups
SELECT seq, wanted AS order_id, id IS NOT NULL AS found, id AS bill_id, status, tax_amount, total_amount,
    payment_method, paid_at
FROM path_lookups LEFT JOIN bills b ON b.order_id = wanted
WHERE kind = 'call' AND http_method = 'GET' AND route = '/api/billing/orders/'
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY created_at, id) = 1
