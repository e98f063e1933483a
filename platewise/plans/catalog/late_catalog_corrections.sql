-- uses: catalog_change_verdicts, catalog_history, menu_events
-- uses: punctual_catalog_changes AS catalog_changes, catalog_change_verdicts AS punctual_verdicts
SELECT c.seq, c.ts, c.entity, c.op, c.target_id, c.is_late, p.verdict AS verdict_before, v.verdict,
    CASE
        WHEN c.seq IN (SELECT seq FROM menu_events) THEN 'ADD'
        WHEN p.verdict = 'OK' AND NOT (c.entity = 'restaurant' AND c.op = 'delete') THEN 'WITHDRAW'
    END AS action,
    h.version_no, h.valid_to
FROM timed_catalog_changes c
JOIN catalog_change_verdicts v ON v.seq = c.seq
LEFT JOIN punctual_verdicts p ON p.seq = c.seq
LEFT JOIN catalog_history h ON h.seq = c.seq
WHERE p.verdict IS DISTINCT FROM v.verdict
