-- uses: stg_events
WITH marked AS (
    SELECT *, team_id = possession_team_id AS own, 60 * match_minute::BIGINT + match_second AS clock
    FROM stg_events
    WHERE possession IS NOT NULL AND possession_team_id IS NOT NULL
)
SELECT match_id, possession, possession_team_id, count(*) AS event_count, max(clock) - min(clock) AS duration_seconds,
    count(*) FILTER (own AND event_type = 'Pass') AS passes, count(*) FILTER (own AND event_type = 'Shot') AS shots,
    coalesce(sum(xg) FILTER (own), 0) AS xg,
    count(*) FILTER (own AND event_type = 'Shot' AND outcome = 'Goal') > 0 AS scored,
    first(x ORDER BY event_index, event_id) FILTER (own AND x IS NOT NULL) AS first_x,
    last(x ORDER BY event_index, event_id) FILTER (own AND x IS NOT NULL) AS last_x
FROM marked
GROUP BY ALL
