-- uses: match_scoreboard, stg_match_documents
SELECT match_id, unnest(['home', 'away']) AS venue, match_date,
    unnest([home_team_id, away_team_id]) AS team_id,
    unnest([away_team_id, home_team_id]) AS opponent_id,
    unnest([home_shots, away_shots]) AS shots,
    round(unnest([home_xg, away_xg]), 6) AS xg_for,
    round(unnest([away_xg, home_xg]), 6) AS xg_against,
    round(unnest([home_xg - away_xg, away_xg - home_xg]), 6) AS xg_diff,
    unnest([home_score - away_score, away_score - home_score]) AS goal_diff
FROM match_scoreboard JOIN stg_match_documents USING (match_id)
WHERE home_team_id IS NOT NULL AND away_team_id IS NOT NULL
