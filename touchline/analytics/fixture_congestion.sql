-- uses: team_sides
SELECT team, match_date, count(*) AS matches_that_day, sum(points)::BIGINT AS points,
    (match_date - lag(match_date) OVER (PARTITION BY team ORDER BY match_date))::INTEGER AS rest_days,
    (sum(count(*)) OVER (PARTITION BY team ORDER BY match_date RANGE INTERVAL 14 DAYS PRECEDING) - count(*))::BIGINT
        AS matches_prior_14_days
FROM team_sides
WHERE team IS NOT NULL AND match_date IS NOT NULL
GROUP BY team, match_date
