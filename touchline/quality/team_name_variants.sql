WITH names AS (
    SELECT team_name, lower(trim(regexp_replace(team_name, '[ \t\r\n\x{A0}]+', ' ', 'g'), ' ')) AS folded_name,
        count(*) AS appearances
    FROM (SELECT unnest([hometeam, awayteam]) AS team_name FROM raw_matches)
    WHERE team_name IS NOT NULL
    GROUP BY team_name
)
SELECT team_name, folded_name,
    first(team_name) OVER (PARTITION BY folded_name ORDER BY appearances DESC, team_name) AS preferred_name, appearances
FROM names
QUALIFY count(*) OVER (PARTITION BY folded_name) > 1
