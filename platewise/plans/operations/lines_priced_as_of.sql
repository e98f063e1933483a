-- Requested lines, priced by the last accepted change to their food up to the time of the request.
-- uses: requested_lines, accepted_catalog_changes
WITH written AS (
    SELECT target_id, ts, arg_max(price, seq) AS price FROM accepted_catalog_changes
    WHERE entity = 'food' AND op != 'delete' GROUP BY ALL
), deleted AS (
    SELECT target_id, min(ts) AS ts FROM accepted_catalog_changes
    WHERE entity = 'food' AND op = 'delete' GROUP BY ALL
)
SELECT seq, line_no, order_id, food_id, coalesce(w.price, f.price) AS unit_price,
    coalesce(f.is_available, true) AND coalesce(d.ts > l.ts, true) AS is_available,
    try_cast(unit_price::DECIMAL(38, 2) * quantity AS DECIMAL(10, 2)) AS subtotal
FROM requested_lines l
ASOF LEFT JOIN written w ON w.target_id = food_id AND l.ts >= w.ts
LEFT JOIN deleted d ON d.target_id = food_id
LEFT JOIN foods f ON f.id = food_id
