-- uses: listed_match_objects, events_of_new_matches
WITH stored AS (
    SELECT match_id, 0 AS attempt FROM raw_event_docs
    UNION ALL
    SELECT match_id, if(ingested_at < TIMESTAMPTZ '2026-03-10 00:00:00+00', 1, 2) FROM events_of_new_matches
)
SELECT match_id, min(attempt) AS loaded_in, count(attempt) AS events_stored
FROM (SELECT DISTINCT match_id FROM listed_match_objects) LEFT JOIN stored USING (match_id)
GROUP BY match_id
