-- uses: inserted_results
SELECT * FROM raw_matches
UNION ALL
SELECT * EXCLUDE (fetch_id, row_no) FROM inserted_results
