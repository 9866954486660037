-- uses: stg_matches, dim_teams
SELECT match_id, division, match_date, source_season,
    (SELECT team_id FROM dim_teams WHERE team_name = home_team) AS home_team_id,
    (SELECT team_id FROM dim_teams WHERE team_name = away_team) AS away_team_id,
    COLUMNS('^(home|away)_(team|goals)$'), result, COLUMNS('^(home|away)_(shots|shots_on_target|corners)$')
FROM stg_matches
