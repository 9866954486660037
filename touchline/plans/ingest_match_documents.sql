-- uses: landed_match_documents as raw_match_docs, stg_match_documents
SELECT match_id, r.competition_id, r.season_id, home_team, home_score, away_score, ingested_at
FROM raw_match_docs r JOIN stg_match_documents USING (match_id)
