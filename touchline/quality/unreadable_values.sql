-- uses: load_lags
SELECT div_raw, date_raw, hometeam, awayteam, source_season, 'date_raw' AS column_name, date_raw AS bad_value
FROM load_lags
WHERE date_raw IS NOT NULL AND match_date IS NULL
UNION ALL
SELECT div_raw, date_raw, hometeam, awayteam, source_season, column_name, bad_value
FROM raw_matches
    UNPIVOT (bad_value FOR column_name IN (fthg, ftag, hthg, htag, hs, as_raw, hst, ast, hc, ac, hy, ay, hr, ar))
WHERE bad_value != '' AND try_cast(regexp_extract(bad_value, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) IS NULL
