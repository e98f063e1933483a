-- uses: bill_versions
SELECT DISTINCT ON (bill_id) * EXCLUDE (version_no, event_id)
FROM bill_versions
ORDER BY bill_id, version_no DESC
