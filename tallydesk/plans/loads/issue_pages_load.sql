SELECT * EXCLUDE (fetched_at) FROM (${landed_issues})
