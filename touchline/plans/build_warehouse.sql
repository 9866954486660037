-- uses: team_sides, dim_teams, home_away_splits
SELECT unnest(['stg_matches', 'fct_matches', 'team_form']) AS model, unnest(['view', 'table', 'table']) AS stored_as,
    unnest([count(*) // 2, count(*) // 2, count(*)]) AS row_count,
    count(DISTINCT team) AS team_count, coalesce(sum(goals_for), 0)::BIGINT AS goals
FROM team_sides
UNION ALL
SELECT 'dim_teams', 'table', count(*), count(DISTINCT team_name), 0 FROM dim_teams
UNION ALL
SELECT 'home_away_splits', 'table', count(*), count(DISTINCT team), coalesce(sum(goals_for), 0)::BIGINT
FROM home_away_splits
