-- uses: ingest_match_results, latest_results
WITH kept AS (
    FROM (SELECT * EXCLUDE (source_season, ingested_at) FROM ingest_match_results)
    UNPIVOT INCLUDE NULLS (kept_value FOR column_name IN (* EXCLUDE (div_raw, date_raw, hometeam, awayteam)))
),
delivered AS (
    FROM (SELECT * EXCLUDE (source_season, fetched_at, row_no) FROM latest_results)
    UNPIVOT (delivered_value FOR column_name IN (* EXCLUDE (div_raw, date_raw, hometeam, awayteam, fetch_id)))
)
SELECT div_raw, date_raw, hometeam, awayteam, column_name, kept_value, delivered_value, fetch_id
FROM kept JOIN delivered USING (div_raw, date_raw, hometeam, awayteam, column_name)
WHERE delivered_value != '' AND delivered_value IS DISTINCT FROM kept_value
