-- uses: login_attempts, upsert_users, place_orders, order_requests, order_moves
WITH RECURSIVE runs AS (
    SELECT run_at::TIMESTAMPTZ AS run_at, opens::TIMESTAMPTZ AS opens, closes::TIMESTAMPTZ AS closes
    FROM (VALUES
        ('2025-02-03', '-infinity', '2025-02-03'),
        ('2025-02-05', '2025-02-03', '2025-02-05'),
        ('2025-02-07', '2025-02-05', 'infinity')
    ) AS schedule (run_at, opens, closes)
), stamped AS (
    SELECT run_at, opens, a.id, is_new AND a.created_at >= opens AS is_added, a.is_active AS began_active,
        max(ts) AS last_success, coalesce(last_success, u.updated_at) AS stamp,
        coalesce(last_success, u.last_verified_at) < run_at - INTERVAL 2 HOUR AS is_idle
    FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY created_at, id) AS seniority FROM upsert_users) a
    JOIN runs ON NOT is_new OR a.created_at < closes
    LEFT JOIN user_accounts u ON u.id = a.id
    LEFT JOIN login_attempts l ON l.email = a.email AND seniority = 1 AND outcome = 'OK' AND ts < closes
    GROUP BY run_at, opens, a.id, is_added, began_active, u.updated_at, u.last_verified_at
), swept AS (
    SELECT *, min(run_at) FILTER (began_active AND is_idle) OVER (PARTITION BY id ORDER BY run_at) AS swept_at
    FROM stamped
), placed AS (
    SELECT id, status, total_amount, updated_at, NULL::TIMESTAMPTZ AS first_run FROM food_orders
    UNION ALL
    SELECT order_id, 'PLACED', total_amount, ts, run_at
    FROM place_orders JOIN order_requests USING (seq, order_id) JOIN runs ON ts >= opens AND ts < closes
    WHERE verdict = 'OK'
), commands AS (
    SELECT id, ts, run_at, new_status, row_number() OVER (PARTITION BY id ORDER BY ts, origin, seq) AS turn
    FROM (
        SELECT 1 AS origin, seq, ts, target_id AS id, new_status FROM order_commands WHERE kind = 'order_status'
        UNION
        SELECT 2, seq, ts, order_id, new_status FROM followup_commands WHERE kind = 'order_status'
    ) JOIN placed USING (id) JOIN runs ON ts >= opens AND ts < closes
    WHERE first_run IS NULL OR first_run <= run_at
), walk (id, turn, status, updated_at, since) AS (
    SELECT id, 0::BIGINT, status, updated_at, coalesce(first_run, '-infinity') FROM placed
    UNION ALL
    SELECT w.id, c.turn, coalesce(m.target, w.status), if(m.target IS NULL, w.updated_at, ts), run_at
    FROM walk w
    JOIN commands c ON c.id = w.id AND c.turn = w.turn + 1
    LEFT JOIN order_moves m ON m.origin = w.status AND m.target = c.new_status
), states AS (
    SELECT run_at, 'food_orders' AS table_name, w.status AS state, first_run = run_at AS is_added, w.updated_at,
        total_amount
    FROM walk w JOIN placed USING (id) JOIN runs ON since <= run_at
    QUALIFY row_number() OVER (PARTITION BY id, run_at ORDER BY turn DESC) = 1
    UNION ALL
    SELECT run_at, 'user_accounts', (began_active AND swept_at IS NULL)::VARCHAR, is_added,
        if(swept_at IS NULL OR swept_at < run_at AND last_success >= swept_at, stamp, swept_at), NULL
    FROM swept
)
SELECT run_at, table_name, state, count(*) AS row_count, count(*) FILTER (is_added) AS new_rows,
    max(updated_at) AS last_updated_at, sum(total_amount)::DECIMAL(20, 2) AS amount
FROM states
GROUP BY run_at, table_name, state
