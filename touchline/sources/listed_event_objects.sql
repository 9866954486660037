-- uses: vetted_event_files
SELECT fetch_id, unnest(range(1, len(ids) + 1))::INTEGER AS element_no, match_id,
    unnest(ids) AS event_id, unnest(elements)::VARCHAR AS event_json, fetched_at
FROM vetted_event_files
WHERE reason IS NULL
