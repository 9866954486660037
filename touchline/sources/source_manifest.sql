SELECT 'results' AS feed, season || '/' || division || '.csv' AS path, division, season
FROM (SELECT division, unnest((SELECT list(season) FROM season_list)) AS season FROM division_list)
UNION BY NAME
SELECT 'matches' AS feed, 'matches/' || competition_id || '/' || season_id || '.json' AS path, competition_id, season_id
FROM competition_list
UNION BY NAME
SELECT 'events' AS feed, 'events/' || match_id || '.json' AS path, match_id
FROM raw_match_docs ANTI JOIN raw_event_docs USING (match_id)
