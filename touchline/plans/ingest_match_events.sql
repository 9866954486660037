-- uses: landed_events as raw_event_docs, stg_events
SELECT match_id, event_id, event_index, period, event_type, ingested_at
FROM raw_event_docs JOIN stg_events USING (match_id, event_id)
