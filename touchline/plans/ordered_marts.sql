-- uses: team_histories, home_away_splits
SELECT 'team_form' AS mart, row_number() OVER (ORDER BY team, match_no) AS row_no,
    team, match_date, match_id, NULL::VARCHAR AS venue, points::BIGINT AS points
FROM team_histories
UNION ALL
SELECT 'home_away_splits', row_number() OVER (ORDER BY team, venue), team, NULL, NULL, venue, points
FROM home_away_splits
