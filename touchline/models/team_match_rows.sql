-- uses: team_sides
SELECT match_id, match_date, venue, team, opponent, goals_for, goals_against, points, win, draw, loss
FROM team_sides
