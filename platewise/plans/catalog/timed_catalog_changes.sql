-- Each catalog change once, and whether one that arrived before it has a later time.
SELECT *, ts < max(ts) OVER (ORDER BY seq) AS is_late FROM (SELECT DISTINCT * FROM catalog_changes)
