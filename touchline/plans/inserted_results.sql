-- uses: scan_match_csv
SELECT *
FROM scan_match_csv ANTI JOIN raw_matches USING (div_raw, date_raw, hometeam, awayteam)
QUALIFY row_number() OVER (PARTITION BY div_raw, date_raw, hometeam, awayteam ORDER BY fetched_at, fetch_id, row_no) = 1
