-- uses: vetted_match_files, vetted_event_files
WITH responses AS (
    SELECT 'results' AS feed, season || '/' || division || '.csv' AS path, fetched_at, fetch_id,
        CASE
            WHEN http_status IS DISTINCT FROM 200 OR body IS NULL THEN 'fetch_failed'
            WHEN NOT regexp_matches(split_part(body, chr(10), 1), '(^\x{FEFF}?|,)(Div|"Div")(,|\r?$)')
                THEN 'no_div_header'
        END AS reason
    FROM result_files
    UNION ALL
    SELECT 'matches', 'matches/' || competition_id || '/' || season_id || '.json', fetched_at, fetch_id, reason
    FROM vetted_match_files
    UNION ALL
    SELECT 'events', 'events/' || match_id || '.json', fetched_at, fetch_id, reason FROM vetted_event_files
),
marked AS (
    SELECT *, bool_and(reason IS NOT NULL) OVER (PARTITION BY path ORDER BY fetched_at DESC, fetch_id DESC) AS failing
    FROM responses
)
SELECT feed, path, last(reason ORDER BY fetched_at, fetch_id) AS reason, count(*) FILTER (failing) AS failures_in_a_row,
    min(fetched_at) FILTER (failing) AS failing_since, max(fetched_at) FILTER (reason IS NULL) AS last_usable_at
FROM marked
GROUP BY feed, path
HAVING bool_or(failing)
