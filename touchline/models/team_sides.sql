-- uses: stg_matches
SELECT *,
    venue = 'home' AS at_home,
    if(at_home, home_team, away_team) AS team,
    if(at_home, away_team, home_team) AS opponent,
    if(at_home, home_goals, away_goals) AS goals_for,
    if(at_home, away_goals, home_goals) AS goals_against,
    try_cast(goals_for::BIGINT - goals_against AS INTEGER) AS goal_diff,
    (result IS NOT DISTINCT FROM if(at_home, 'H', 'A'))::INTEGER AS win,
    (result IS NOT DISTINCT FROM 'D')::INTEGER AS draw,
    (result IS NOT DISTINCT FROM if(at_home, 'A', 'H'))::INTEGER AS loss,
    3 * win + draw AS points
FROM (SELECT *, unnest(['home', 'away']) AS venue FROM stg_matches)
