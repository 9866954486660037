-- uses: stg_matches, dim_teams, fct_matches, team_form, home_away_splits
WITH cells AS (
    SELECT 'stg_matches' AS model,
        unnest(['match_id', 'match_date', 'home_team', 'away_team', 'result']) AS column_name,
        match_id, match_date, home_team AS team, away_team AS opponent,
        unnest([match_id, match_date::VARCHAR, home_team, away_team, result]) AS cell
    FROM stg_matches
    UNION ALL
    SELECT 'dim_teams', unnest(['team_id', 'team_name']), NULL, NULL, team_name, NULL, unnest([team_id, team_name])
    FROM dim_teams
    UNION ALL
    SELECT 'fct_matches', unnest(['match_id', 'home_team_id', 'away_team_id']), match_id, match_date, home_team,
        away_team,
        unnest([match_id, home_team_id, away_team_id])
    FROM fct_matches
    UNION ALL
    SELECT 'team_form', 'match_id', match_id, match_date, team, opponent, match_id FROM team_form
    UNION ALL
    SELECT 'home_away_splits', 'team', NULL, NULL, team, NULL, team FROM home_away_splits
)
SELECT * EXCLUDE (cell) FROM cells WHERE cell IS NULL
