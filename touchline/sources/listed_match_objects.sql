-- uses: vetted_match_files
SELECT fetch_id, unnest(range(1, len(ids) + 1))::INTEGER AS element_no, competition_id, season_id,
    unnest(ids) AS match_id, unnest(elements)::VARCHAR AS match_json, fetched_at
FROM vetted_match_files
WHERE reason IS NULL
