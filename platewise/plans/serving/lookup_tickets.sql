-- uses: path_lookups
WITH answers AS (
    SELECT seq, wanted, id, order_id, status, if(json_valid(items_json), items_json, NULL) AS doc
    FROM path_lookups LEFT JOIN kitchen_tickets ON id = wanted
    WHERE kind = 'call' AND http_method = 'GET' AND route = '/api/kitchen/tickets/'
), items AS (
    SELECT seq, unnest(doc -> '$[*]') AS item, generate_subscripts(doc -> '$[*]', 1) AS place FROM answers
), bad AS (
    SELECT seq FROM answers WHERE json_type(doc) IS DISTINCT FROM 'ARRAY'
    UNION
    SELECT seq FROM items
    WHERE (json_type(item, '$.food_id') = 'VARCHAR' AND json_type(item, '$.food_name') = 'VARCHAR'
        AND suffix(json_type(item, '$.quantity'), 'BIGINT')) IS NOT TRUE
)
SELECT seq, coalesce(place, 0)::INTEGER AS position, wanted AS ticket_id,
    CASE WHEN id IS NULL THEN 'NOT_FOUND' WHEN seq IN (FROM bad) THEN 'BAD_ITEMS' ELSE 'OK' END AS outcome,
    order_id, status, item ->> '$.food_id' AS food_id, item ->> '$.food_name' AS food_name,
    (item ->> '$.quantity')::BIGINT AS quantity
FROM answers LEFT JOIN (FROM items ANTI JOIN bad USING (seq)) USING (seq)
