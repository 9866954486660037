-- uses: scan_match_csv, inserted_results
WITH counted AS (
    SELECT fetch_id, division, season, fetched_at,
        (SELECT count(*) FROM scan_match_csv s WHERE s.fetch_id = f.fetch_id) AS rows_fetched,
        (SELECT count(*) FROM inserted_results i WHERE i.fetch_id = f.fetch_id) AS rows_inserted
    FROM result_files f
)
SELECT * EXCLUDE (fetched_at), sum(rows_inserted) OVER (ORDER BY fetched_at, fetch_id)::BIGINT AS inserted_so_far
FROM counted
