-- uses: team_histories
SELECT * EXCLUDE (match_no) FROM team_histories
