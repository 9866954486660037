-- uses: scan_match_csv
WITH fixtures AS (
    SELECT fetch_id, div_raw, date_raw, hometeam, awayteam,
        list_value(*COLUMNS(* EXCLUDE (fetch_id, row_no, source_season, fetched_at))) AS cells
    FROM scan_match_csv
    QUALIFY row_number() OVER (PARTITION BY fetch_id, div_raw, date_raw, hometeam, awayteam ORDER BY row_no) = 1
),
pairs AS (
    SELECT fetch_id,
        lag(fetch_id) OVER (PARTITION BY division, season ORDER BY fetched_at, fetch_id) AS previous_fetch_id
    FROM result_files SEMI JOIN fixtures USING (fetch_id)
    QUALIFY previous_fetch_id IS NOT NULL
),
later AS (SELECT * FROM pairs JOIN fixtures USING (fetch_id)),
earlier AS (SELECT p.*, f.* EXCLUDE (fetch_id) FROM pairs p JOIN fixtures f ON f.fetch_id = p.previous_fetch_id)
SELECT fetch_id, previous_fetch_id, div_raw, date_raw, hometeam, awayteam,
    CASE WHEN earlier.cells IS NULL THEN 'added' WHEN later.cells IS NULL
        THEN 'withdrawn' ELSE 'changed' END AS change_type
FROM earlier FULL JOIN later USING (fetch_id, previous_fetch_id, div_raw, date_raw, hometeam, awayteam)
WHERE earlier.cells IS DISTINCT FROM later.cells
