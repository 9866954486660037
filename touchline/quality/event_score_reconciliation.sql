-- uses: stg_events, stg_match_documents
SELECT match_id, home_score, away_score, count(event_id) AS event_count,
    count(*) FILTER (event_type = 'Shot' AND outcome = 'Goal' AND team_id = home_team_id) AS home_event_goals,
    count(*) FILTER (event_type = 'Shot' AND outcome = 'Goal' AND team_id = away_team_id) AS away_event_goals,
    CASE
        WHEN competition_id IS NULL THEN 'no_document'
        WHEN event_count = 0 THEN 'no_events'
        WHEN list_count([home_score, away_score, home_team_id, away_team_id]) < 4 THEN 'incomplete_document'
        WHEN [home_score, away_score] != [home_event_goals, away_event_goals] THEN 'mismatch'
        ELSE 'ok'
    END AS status
FROM stg_match_documents FULL JOIN stg_events USING (match_id)
GROUP BY match_id, competition_id, home_score, away_score, home_team_id, away_team_id
