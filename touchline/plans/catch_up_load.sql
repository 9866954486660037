-- uses: inserted_results, listed_match_objects, listed_event_objects
WITH files AS (
    SELECT *,
        CASE WHEN epoch(fetched_at) < epoch(DATE '2026-03-10') AND feed != 'matches' THEN 1
            WHEN epoch(fetched_at) < epoch(DATE '2026-03-13') THEN 2 ELSE 3 END AS seen_in
    FROM (
        SELECT 'results' AS feed, fetch_id, fetched_at, NULL AS match_id FROM result_files
        UNION ALL SELECT 'matches', fetch_id, fetched_at, NULL FROM match_files
        UNION ALL SELECT 'events', fetch_id, fetched_at, match_id FROM event_files
    )
),
listed AS (
    SELECT l.match_id, min(seen_in) AS listed_in
    FROM listed_match_objects l JOIN files f ON f.feed = 'matches' AND f.fetch_id = l.fetch_id
    GROUP BY ALL
),
inserted AS (
    SELECT 'results' AS feed, fetch_id FROM inserted_results
    UNION ALL
    SELECT 'matches', fetch_id FROM listed_match_objects ANTI JOIN raw_match_docs USING (match_id)
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at, fetch_id) = 1
    UNION ALL
    SELECT 'events', fetch_id
    FROM listed_event_objects ANTI JOIN raw_event_docs USING (match_id) SEMI JOIN listed USING (match_id)
    QUALIFY rank() OVER (PARTITION BY match_id ORDER BY fetched_at, fetch_id) = 1
        AND row_number() OVER (PARTITION BY fetch_id, event_id) = 1
)
SELECT feed, fetch_id,
    CASE WHEN feed != 'events' OR match_id IN (SELECT match_id FROM raw_event_docs) THEN seen_in
        WHEN listed_in IS NOT NULL THEN greatest(seen_in, listed_in) END AS handled_in,
    (SELECT count(*) FROM inserted i WHERE i.feed = f.feed AND i.fetch_id = f.fetch_id) AS rows_inserted
FROM files f LEFT JOIN listed USING (match_id)
