-- uses: team_sides
SELECT team, venue, count(*) AS matches_played,
    count(*) FILTER (win = 1) AS wins, count(*) FILTER (draw = 1) AS draws, count(*) FILTER (loss = 1) AS losses,
    sum(COLUMNS(['goals_for', 'goals_against', 'points']))::BIGINT,
    ((200 * sum(points) + count(*)) // (2 * count(*))) / 100 AS avg_points_per_match
FROM team_sides
GROUP BY ALL
