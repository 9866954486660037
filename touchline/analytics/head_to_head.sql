-- uses: team_sides
SELECT team AS team_a, opponent AS team_b, count(*) AS meetings,
    sum(win)::BIGINT AS a_wins, sum(draw)::BIGINT AS draws, sum(loss)::BIGINT AS b_wins,
    sum(goals_for)::BIGINT AS a_goals, sum(goals_against)::BIGINT AS b_goals, max(match_date) AS last_meeting
FROM team_sides
WHERE team < opponent
GROUP BY ALL
