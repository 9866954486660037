-- uses: stg_matches, dim_teams, fct_matches
WITH keys AS (
    SELECT 'stg_matches' AS model, 'match_id' AS column_name, match_id AS repeated_value FROM stg_matches
    UNION ALL
    SELECT 'dim_teams', unnest(['team_id', 'team_name']), unnest([team_id, team_name]) FROM dim_teams
    UNION ALL
    SELECT 'fct_matches', 'match_id', match_id FROM fct_matches
)
SELECT *, count(*) AS occurrences FROM keys WHERE repeated_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
