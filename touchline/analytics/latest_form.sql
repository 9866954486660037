-- uses: team_histories
SELECT team, match_no AS matches_seen, match_date AS last_match_date, opponent AS last_opponent,
    points_last_5, goal_diff_last_5
FROM team_histories
WHERE team IS NOT NULL AND match_date IS NOT NULL
QUALIFY match_no = max(match_no) OVER (PARTITION BY team)
