-- uses: stg_matches
SELECT division, source_season, home_team, away_team, count(*) AS copies, count(DISTINCT match_date) AS distinct_dates,
    min(match_date) AS first_date, max(match_date) AS last_date, count(DISTINCT result) > 1 AS results_differ
FROM stg_matches
WHERE division IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
