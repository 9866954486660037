-- uses: parsed_events, stg_events
WITH events AS (
    SELECT e.*, doc, row_number() OVER (PARTITION BY match_id ORDER BY event_index, event_id) AS place
    FROM stg_events e JOIN parsed_events USING (match_id, event_id)
    WHERE event_index IS NOT NULL AND match_minute IS NOT NULL
),
named AS (
    SELECT match_id, team_id, place, match_minute, event_type = 'Lineup' AS started,
        unnest(CASE event_type
            WHEN 'Lineup' THEN json_extract(doc, '$.tactics.lineup[*].id')
            WHEN 'Substitution' THEN [json_extract(doc, '$.substitution.replacement.id')]
        END) AS id
    FROM events
),
entries AS (
    SELECT *, try_cast(regexp_extract(id, '^-?[0-9]+$') AS BIGINT) AS player_id
    FROM named
    WHERE team_id IS NOT NULL AND player_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id, team_id, player_id ORDER BY place) = 1
),
spells AS (
    SELECT *, coalesce(
        (SELECT min(e.place) FROM events e WHERE e.match_id = s.match_id AND e.team_id = s.team_id
            AND e.player_id = s.player_id AND e.event_type = 'Substitution' AND e.place > s.place),
        (SELECT max(e.place) FROM events e WHERE e.match_id = s.match_id)
    ) AS last_place
    FROM entries s
)
SELECT s.match_id, s.team_id, s.player_id, started, s.match_minute AS minute_on,
    arg_max(e.match_minute, e.place) AS minute_off, greatest(minute_off::BIGINT - minute_on, 0) AS minutes_played,
    count(*) FILTER (event_type = 'Shot' AND outcome = 'Goal' AND e.team_id = s.team_id) AS goals_for,
    count(*) FILTER (event_type = 'Shot' AND outcome = 'Goal' AND e.team_id != s.team_id) AS goals_against,
    coalesce(sum(xg) FILTER (e.team_id = s.team_id), 0) AS xg_for,
    coalesce(sum(xg) FILTER (e.team_id != s.team_id), 0) AS xg_against
FROM spells s JOIN events e ON e.match_id = s.match_id AND e.place BETWEEN s.place AND s.last_place
GROUP BY s.match_id, s.team_id, s.player_id, started, s.match_minute
