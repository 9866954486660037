-- uses: inserted_results
WITH stored AS (
    SELECT div_raw, date_raw, hometeam, awayteam, 0 AS added_in FROM raw_matches
    UNION ALL
    SELECT div_raw, date_raw, hometeam, awayteam, if(fetched_at < TIMESTAMPTZ '2026-03-10 00:00:00+00', 1, 2)
    FROM inserted_results
)
SELECT attempt,
    count(*) FILTER (added_in = attempt) AS rows_inserted,
    count(added_in) AS rows_stored,
    count(DISTINCT (div_raw, date_raw, hometeam, awayteam))
        FILTER (div_raw || date_raw || hometeam || awayteam IS NOT NULL)
        AS fixture_keys
FROM (VALUES (1), (2), (3)) attempts(attempt) LEFT JOIN stored ON added_in <= attempt
GROUP BY attempt
