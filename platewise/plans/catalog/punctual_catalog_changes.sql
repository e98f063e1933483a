-- uses: timed_catalog_changes
SELECT * EXCLUDE (is_late) FROM timed_catalog_changes WHERE NOT is_late
