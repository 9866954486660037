-- uses: vetted_match_files, vetted_event_files
WITH files AS (
    SELECT 'matches' AS feed, fetch_id, reason, ids::VARCHAR[] AS ids FROM vetted_match_files
    UNION ALL
    SELECT 'events', fetch_id, reason, ids FROM vetted_event_files
)
SELECT feed, fetch_id, reason,
    CASE WHEN reason = 'missing_key' THEN len(ids) - list_count(ids) END::INTEGER AS bad_elements,
    CASE WHEN reason = 'missing_key' THEN list_position(ids, NULL) END AS first_bad_position
FROM files
WHERE reason IS NOT NULL
