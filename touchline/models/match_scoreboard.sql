-- uses: stg_events, stg_match_documents
SELECT match_id, count(*) AS event_count,
    count(*) FILTER (event_type = 'Shot' AND team_id = home_team_id) AS home_shots,
    count(*) FILTER (event_type = 'Shot' AND team_id = away_team_id) AS away_shots,
    count(*) FILTER (event_type = 'Shot' AND team_id = home_team_id AND outcome = 'Goal') AS home_goals,
    count(*) FILTER (event_type = 'Shot' AND team_id = away_team_id AND outcome = 'Goal') AS away_goals,
    coalesce(sum(xg) FILTER (team_id = home_team_id), 0) AS home_xg,
    coalesce(sum(xg) FILTER (team_id = away_team_id), 0) AS away_xg
FROM stg_events JOIN stg_match_documents USING (match_id)
GROUP BY match_id
