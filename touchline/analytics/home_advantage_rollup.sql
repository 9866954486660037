-- uses: stg_matches
SELECT ['division_season', 'division', 'season', 'all'][grouping(division, source_season) + 1] AS grain,
    division, source_season, count(*) AS matches,
    count(*) FILTER (result = 'H') AS home_wins, count(*) FILTER (result = 'D') AS draws,
    count(*) FILTER (result = 'A') AS away_wins, home_wins / matches AS home_win_share,
    avg(home_goals::BIGINT - away_goals) AS avg_home_margin
FROM stg_matches
WHERE result IN ('H', 'D', 'A')
GROUP BY CUBE (division, source_season)
HAVING count(*) > 0
