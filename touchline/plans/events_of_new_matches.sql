-- uses: listed_event_objects
SELECT match_id, event_id, event_json, fetched_at AS ingested_at
FROM listed_event_objects ANTI JOIN raw_event_docs USING (match_id)
QUALIFY rank() OVER (PARTITION BY match_id ORDER BY fetched_at, fetch_id) = 1
    AND row_number() OVER (PARTITION BY fetch_id, event_id ORDER BY element_no) = 1
