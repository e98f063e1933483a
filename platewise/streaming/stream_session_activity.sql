-- uses: session_intervals, gateway_calls
SELECT s.seq AS login_seq, email, valid_to,
    count(*) FILTER (ts >= valid_from AND ts < valid_to) AS live_calls,
    max(ts) FILTER (ts >= valid_from AND ts < valid_to) AS last_live_call_at,
    count(*) FILTER (ts >= valid_to) AS calls_after_end
FROM session_intervals s LEFT JOIN gateway_calls ON token = session_id
GROUP BY ALL
