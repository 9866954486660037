-- uses: stg_events
SELECT match_id, count(*) AS event_count, max(match_minute) AS last_minute,
    count(DISTINCT period) FILTER (event_type = 'Half End' AND period IN (1, 2))::INTEGER AS halves_ended,
    if(max(event_index) > count(*), max(event_index) - count(*), 0) AS events_missing,
    'events/' || match_id || '.json' AS path
FROM stg_events
GROUP BY match_id
HAVING halves_ended < 2 OR events_missing > 0
