-- The messages of a known type in which every field is present and of its type.
-- uses: typed_messages
WITH types (topic, event_type, fields) AS (VALUES
    ('order.events', 'order.placed',
     'order_id user_id restaurant_id total_amount items delivery_address special_instructions placed_at'),
    ('order.events', 'order.status_updated', 'order_id restaurant_id old_status new_status updated_at'),
    ('bill.events', 'bill.generated',
     'bill_id order_id restaurant_id user_id subtotal tax_amount discount_amount total_amount'),
    ('bill.events', 'bill.paid',
     'bill_id order_id restaurant_id user_id total_amount payment_method paid_at'),
    ('user.events', 'user.login_success', 'user_id email role'),
    ('menu.events', 'restaurant.created', 'restaurant_id owner_id name'),
    ('menu.events', 'restaurant.updated', 'restaurant_id name'),
    ('menu.events', 'menu.category_created', 'restaurant_id category_id name'),
    ('menu.events', 'menu.category_updated', 'restaurant_id category_id name'),
    ('menu.events', 'menu.category_deleted', 'restaurant_id category_id'),
    ('menu.events', 'menu.food_created', 'restaurant_id food_id category_id name price'),
    ('menu.events', 'menu.food_updated', 'restaurant_id food_id category_id name price'),
    ('menu.events', 'menu.food_deleted', 'restaurant_id food_id')
), known AS (
    SELECT *, if(topic = 'menu.events', doc -> '$', doc -> '$.data') AS body
    FROM typed_messages JOIN types USING (topic, event_type)
), objects AS (
    SELECT seq, doc AS object, if(topic = 'menu.events', 'timestamp', 'timestamp event_id') AS fields
    FROM known
    UNION ALL
    SELECT seq, body, fields FROM known
    UNION ALL
    SELECT seq, unnest(body -> '$.items[*]'),
        'food_id food_name food_description quantity unit_price subtotal'
    FROM known WHERE event_type = 'order.placed'
), cells AS (
    SELECT seq, field, json_type(object, '$.' || field) AS kind, object ->> ('$.' || field) AS text
    FROM (SELECT seq, object, unnest(string_split(fields, ' ')) AS field FROM objects)
), faults AS (
    SELECT seq FROM cells
    WHERE CASE
        WHEN field IN ('delivery_address', 'special_instructions', 'food_description')
            THEN coalesce(kind, 'NULL') IN ('NULL', 'VARCHAR')
        WHEN suffix(field, '_id') THEN regexp_full_match(text, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
        WHEN suffix(field, '_at') OR field = 'timestamp'
            THEN regexp_full_match(upper(text), '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                AND try_cast(upper(text) AS TIMESTAMPTZ) IS NOT NULL
        WHEN regexp_matches(field, 'amount|price|subtotal')
            THEN regexp_full_match(text, '-?\d{1,8}(\.\d{1,2})?')
        WHEN field = 'quantity' THEN suffix(kind, 'BIGINT') AND try_cast(text AS INTEGER) IS NOT NULL
        WHEN field = 'items' THEN kind = 'ARRAY'
        WHEN field = 'payment_method' THEN text IN ('cash', 'card', 'upi')
        ELSE kind = 'VARCHAR'
    END IS NOT TRUE
)
SELECT seq, payload, event_type, body, doc ->> '$.event_id' AS event_id,
    try_cast(upper(doc ->> '$.timestamp') AS TIMESTAMPTZ) AS event_time
FROM known ANTI JOIN faults USING (seq)
