-- uses: team_sides
WITH totals AS (
    SELECT division, source_season, team, count(*) AS played,
        sum(win)::BIGINT AS wins, sum(draw)::BIGINT AS draws, sum(loss)::BIGINT AS losses,
        coalesce(sum(goals_for), 0)::BIGINT AS goals_for, coalesce(sum(goals_against), 0)::BIGINT AS goals_against,
        (coalesce(sum(goals_for), 0) - coalesce(sum(goals_against), 0))::BIGINT AS goal_diff,
        sum(points)::BIGINT AS points
    FROM team_sides
    WHERE team IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    rank() OVER (PARTITION BY division, source_season ORDER BY points DESC, goal_diff DESC, goals_for DESC)
        AS table_rank
FROM totals
