-- uses: team_sides
WITH known AS (
    SELECT unnest([hometeam, awayteam]) AS team FROM raw_matches
    WHERE ingested_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
)
SELECT venue || '_team_id' AS column_name, match_id, match_date, md5(team) AS team_id, team AS team_name
FROM team_sides ANTI JOIN known USING (team)
WHERE team IS NOT NULL
