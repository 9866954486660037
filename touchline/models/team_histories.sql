-- uses: team_sides
SELECT match_id, match_date, team, opponent, goals_for, goals_against, points, goal_diff,
    sum(points) OVER recent::BIGINT AS points_last_5,
    sum(goal_diff) OVER recent::BIGINT AS goal_diff_last_5,
    row_number() OVER recent AS match_no
FROM team_sides
WINDOW recent AS (PARTITION BY team ORDER BY match_date, match_id, opponent, goals_for, goals_against, points
    ROWS 4 PRECEDING)
