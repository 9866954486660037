-- uses: listed_match_objects
SELECT * FROM raw_match_docs
UNION ALL
SELECT match_id, competition_id, season_id, match_json, fetched_at
FROM listed_match_objects ANTI JOIN raw_match_docs USING (match_id)
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at, fetch_id, element_no) = 1
