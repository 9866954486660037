-- uses: ingest_match_results as raw_matches, team_form
SELECT * FROM team_form
