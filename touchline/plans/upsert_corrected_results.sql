-- uses: latest_results
WITH merged AS (
    SELECT s AS stored_row, l.fetched_at,
        s.* REPLACE (
            coalesce(nullif(l.time_raw, ''), s.time_raw) AS time_raw, coalesce(nullif(l.fthg, ''), s.fthg) AS fthg,
            coalesce(nullif(l.ftag, ''), s.ftag) AS ftag, coalesce(nullif(l.ftr, ''), s.ftr) AS ftr,
            coalesce(nullif(l.hthg, ''), s.hthg) AS hthg, coalesce(nullif(l.htag, ''), s.htag) AS htag,
            coalesce(nullif(l.htr, ''), s.htr) AS htr, coalesce(nullif(l.referee, ''), s.referee) AS referee,
            coalesce(nullif(l.hs, ''), s.hs) AS hs, coalesce(nullif(l.as_raw, ''), s.as_raw) AS as_raw,
            coalesce(nullif(l.hst, ''), s.hst) AS hst, coalesce(nullif(l.ast, ''), s.ast) AS ast,
            coalesce(nullif(l.hf, ''), s.hf) AS hf, coalesce(nullif(l.af, ''), s.af) AS af,
            coalesce(nullif(l.hc, ''), s.hc) AS hc, coalesce(nullif(l.ac, ''), s.ac) AS ac,
            coalesce(nullif(l.hy, ''), s.hy) AS hy, coalesce(nullif(l.ay, ''), s.ay) AS ay,
            coalesce(nullif(l.hr, ''), s.hr) AS hr, coalesce(nullif(l.ar, ''), s.ar) AS ar
        )
    FROM raw_matches s LEFT JOIN latest_results l USING (div_raw, date_raw, hometeam, awayteam)
),
compared AS (
    SELECT *, stored_row IS DISTINCT FROM struct_pack(*COLUMNS(* EXCLUDE (stored_row, fetched_at))) AS changed
    FROM merged
)
SELECT * EXCLUDE (stored_row, fetched_at, changed) REPLACE (if(changed, fetched_at, ingested_at) AS ingested_at),
    if(changed, 'updated', 'kept') AS merge_action
FROM compared
UNION ALL
SELECT * EXCLUDE (fetch_id, row_no), 'inserted'
FROM latest_results ANTI JOIN raw_matches USING (div_raw, date_raw, hometeam, awayteam)
