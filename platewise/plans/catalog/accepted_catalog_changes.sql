-- Each accepted catalog change once, with its turn among them.
-- uses: catalog_change_verdicts
SELECT *, row_number() OVER (ORDER BY ts, seq) AS turn
FROM (SELECT DISTINCT * FROM catalog_changes)
WHERE seq IN (SELECT seq FROM catalog_change_verdicts WHERE verdict = 'OK')
