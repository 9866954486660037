-- uses: team_sides
WITH sides AS (
    SELECT *, date_trunc('month', match_date)::DATE AS month_start
    FROM team_sides
    WHERE team IS NOT NULL AND match_date IS NOT NULL
),
totals AS (
    SELECT m.*, team, count(*) AS played, sum(points)::BIGINT AS points
    FROM (SELECT DISTINCT division, source_season, month_start FROM sides) m
    JOIN sides s
        ON s.division IS NOT DISTINCT FROM m.division AND s.source_season = m.source_season
        AND s.month_start <= m.month_start
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY division, source_season, month_start ORDER BY points DESC) AS table_rank
FROM totals
