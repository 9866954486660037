-- uses: listed_match_objects
SELECT match_id, competition_id, season_id, fetched_at AS first_listed_at, 'events/' || match_id || '.json' AS path
FROM listed_match_objects ANTI JOIN raw_event_docs USING (match_id)
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at, fetch_id) = 1
