-- uses: check_not_null, check_unique, check_accepted_values, fct_matches, dim_teams
WITH declared(model, column_names, check_name) AS (
    VALUES
        ('stg_matches', ['match_id', 'match_date', 'home_team', 'away_team', 'result'], 'not_null'),
        ('dim_teams', ['team_id', 'team_name'], 'not_null'),
        ('fct_matches', ['match_id', 'home_team_id', 'away_team_id'], 'not_null'),
        ('team_form', ['match_id'], 'not_null'),
        ('home_away_splits', ['team'], 'not_null'),
        ('stg_matches', ['match_id'], 'unique'),
        ('dim_teams', ['team_id', 'team_name'], 'unique'),
        ('fct_matches', ['match_id'], 'unique'),
        ('stg_matches', ['result'], 'accepted_values'),
        ('fct_matches', ['home_team_id', 'away_team_id'], 'relationships')
),
failing AS (
    SELECT model, column_name, 'not_null' AS check_name FROM check_not_null
    UNION ALL
    SELECT model, column_name, 'unique' FROM check_unique
    UNION ALL
    SELECT 'stg_matches', 'result', 'accepted_values' FROM check_accepted_values
    UNION ALL
    SELECT 'fct_matches', column_name, 'relationships'
    FROM (FROM fct_matches UNPIVOT (team_id FOR column_name IN (home_team_id, away_team_id)))
        ANTI JOIN dim_teams USING (team_id)
)
SELECT model, column_name, check_name, count(failing.model) AS failures, if(failures = 0, 'pass', 'fail') AS status
FROM (SELECT model, unnest(column_names) AS column_name, check_name FROM declared)
    LEFT JOIN failing USING (model, column_name, check_name)
GROUP BY model, column_name, check_name
