SELECT restaurant_id, strftime(coalesce(paid_at, updated_at), '%Y%m')::INTEGER AS month,
    coalesce(payment_method, 'cash') AS payment_method, count(*) AS bill_count,
    sum(subtotal)::DECIMAL(20, 2) AS subtotal, sum(tax_amount)::DECIMAL(20, 2) AS tax_amount,
    sum(discount_amount)::DECIMAL(20, 2) AS discount_amount, sum(total_amount)::DECIMAL(20, 2) AS total_amount
FROM bills
WHERE status = 'PAID'
GROUP BY ALL
