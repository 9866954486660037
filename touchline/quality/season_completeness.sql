-- uses: team_sides
SELECT division, source_season, count(DISTINCT team) AS teams, teams * (teams - 1) AS expected_fixtures,
    count(DISTINCT (home_team, away_team)) AS played_fixtures, expected_fixtures - played_fixtures AS missing_fixtures,
    count(*) FILTER (at_home) - played_fixtures AS surplus_rows
FROM team_sides
WHERE team != opponent
GROUP BY division, source_season
