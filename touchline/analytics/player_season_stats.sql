-- uses: stg_events
WITH chances AS (
    SELECT match_id, key_pass_id AS event_id, 'Pass' AS event_type,
        count(*) FILTER (outcome = 'Goal') AS goals_set_up, sum(xg) AS xg_set_up
    FROM stg_events
    GROUP BY match_id, key_pass_id
)
SELECT competition_id, season_id, player_id, count(DISTINCT match_id) AS matches,
    count(*) FILTER (event_type = 'Pass') AS passes,
    count(*) FILTER (event_type = 'Pass' AND outcome IS NULL) AS passes_completed,
    count(*) FILTER (event_type = 'Shot') AS shots,
    count(*) FILTER (event_type = 'Shot' AND outcome = 'Goal') AS goals,
    coalesce(sum(xg), 0) AS xg, coalesce(sum(goals_set_up), 0)::BIGINT AS assists,
    coalesce(sum(xg_set_up), 0) AS xg_assisted
FROM stg_events JOIN raw_match_docs USING (match_id) LEFT JOIN chances USING (match_id, event_id, event_type)
WHERE player_id IS NOT NULL
GROUP BY ALL
