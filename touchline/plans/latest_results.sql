-- uses: scan_match_csv
SELECT *
FROM scan_match_csv
QUALIFY row_number()
    OVER (PARTITION BY div_raw, date_raw, hometeam, awayteam ORDER BY (fetched_at, fetch_id, row_no) DESC) = 1
