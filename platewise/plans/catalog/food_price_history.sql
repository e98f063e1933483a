-- uses: price_events
WITH marked AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY food_id ORDER BY event_time, seq) AS opens
    FROM (SELECT * FROM price_events QUALIFY seq = min(seq) OVER (PARTITION BY payload))
), periods AS (
    SELECT food_id, period_no::INTEGER AS period_no, price, min(event_time) AS valid_from, count(*) AS events
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY food_id ORDER BY event_time, seq) AS period_no
        FROM marked
    ) GROUP BY ALL
)
SELECT food_id, period_no, price, valid_from,
    lead(valid_from) OVER (PARTITION BY food_id ORDER BY period_no) AS valid_to, events AS event_count
FROM periods
