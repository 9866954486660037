-- uses: load_lags
WITH keyed AS (
    SELECT *, div_raw || date_raw || hometeam || awayteam AS key,
        list_filter(
            [fthg, ftag, hthg, htag, hs, as_raw, hst, ast, hc, ac, hy, ay, hr, ar],
            lambda text: text != '' AND try_cast(regexp_extract(text, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) IS NULL
        ) AS unreadable
    FROM load_lags
)
SELECT div_raw, date_raw, hometeam, awayteam, source_season, ingested_at,
    concat_ws(
        ',',
        CASE WHEN key IS NULL THEN 'incomplete_key' END,
        CASE WHEN count(key) OVER (PARTITION BY key) > 1 THEN 'repeated_key' END,
        CASE WHEN match_date IS NULL THEN 'no_date' END,
        CASE WHEN ftr IS NULL OR ftr NOT IN ('H', 'D', 'A') THEN 'no_result' END,
        CASE WHEN len(unreadable) > 0 THEN 'unreadable_count' END
    ) AS faults
FROM keyed
QUALIFY faults != ''
