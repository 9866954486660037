-- uses: listed_event_objects
SELECT match_id, count(event_json) AS events_before, count(*) - count(event_json) AS events_added,
    count(*) AS events_after
FROM raw_event_docs FULL JOIN (SELECT DISTINCT match_id, event_id FROM listed_event_objects) USING (match_id, event_id)
GROUP BY match_id
