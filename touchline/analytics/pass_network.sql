-- uses: stg_events
SELECT team_id, player_id AS passer_id, recipient_id, count(*) AS passes, count(DISTINCT match_id) AS matches,
    count(*) / sum(count(*)) OVER (PARTITION BY team_id, player_id) AS share_of_passer,
    avg(x) FILTER (y IS NOT NULL) AS avg_x, avg(y) FILTER (x IS NOT NULL) AS avg_y
FROM stg_events
WHERE event_type = 'Pass' AND outcome IS NULL AND team_id IS NOT NULL AND player_id != recipient_id
GROUP BY team_id, player_id, recipient_id
