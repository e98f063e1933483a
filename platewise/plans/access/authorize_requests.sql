-- uses: gateway_calls, session_intervals
SELECT c.seq, coalesce(screened, if(s.seq IS NULL, 'NO_SESSION', 'ALLOWED')) AS verdict, s.seq AS login_seq,
    s.email
FROM gateway_calls c
LEFT JOIN session_intervals s ON session_id = token AND valid_from <= ts AND ts < valid_to
QUALIFY row_number() OVER (PARTITION BY c.seq ORDER BY valid_from DESC, s.seq DESC) = 1
