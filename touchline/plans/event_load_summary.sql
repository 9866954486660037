-- uses: listed_match_objects, events_of_new_matches
WITH listed AS (
    SELECT DISTINCT competition_id, season_id, match_id,
        match_id IN (SELECT match_id FROM raw_event_docs) AS loaded,
        (SELECT count(*) FROM events_of_new_matches e WHERE e.match_id = m.match_id) AS inserted
    FROM listed_match_objects m
)
SELECT competition_id, season_id, count(match_id) AS matches_listed,
    count(*) FILTER (loaded) AS already_loaded, count(*) FILTER (NOT loaded) AS new_matches,
    coalesce(sum(inserted), 0)::BIGINT AS events_inserted,
    count(*) FILTER (NOT loaded AND inserted = 0) AS still_pending
FROM (SELECT DISTINCT competition_id, season_id FROM match_files) LEFT JOIN listed USING (competition_id, season_id)
GROUP BY ALL
