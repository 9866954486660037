SELECT DISTINCT md5(name) AS team_id, name AS team_name
FROM (SELECT unnest([hometeam, awayteam]) AS name FROM raw_matches)
