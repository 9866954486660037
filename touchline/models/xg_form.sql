-- uses: xg_differential
SELECT match_id, venue, team_id, match_date,
    count(*) OVER recent::INTEGER AS matches_in_frame,
    round(sum(xg_diff) OVER recent, 6) AS xg_diff_last_5,
    sum(goal_diff) OVER recent::BIGINT AS goal_diff_last_5
FROM xg_differential
WINDOW recent AS (PARTITION BY team_id ORDER BY match_date, match_id, venue ROWS 4 PRECEDING)
