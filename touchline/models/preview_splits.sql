-- uses: home_away_splits
SELECT * FROM home_away_splits ORDER BY team NULLS LAST, venue LIMIT 10
