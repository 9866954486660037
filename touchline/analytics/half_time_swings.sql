-- uses: team_sides
SELECT team,
    CASE result_ht WHEN 'D' THEN 'level' WHEN if(at_home, 'H', 'A')
        THEN 'leading' ELSE 'trailing' END AS half_time_state,
    count(*) AS matches, sum(win)::BIGINT AS wins, sum(draw)::BIGINT AS draws, sum(loss)::BIGINT AS losses,
    avg(points) AS points_per_match
FROM team_sides
WHERE team IS NOT NULL AND result IN ('H', 'D', 'A') AND result_ht IN ('H', 'D', 'A')
GROUP BY ALL
