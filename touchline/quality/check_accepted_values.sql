SELECT ftr AS bad_value, count(*) AS occurrences FROM raw_matches WHERE ftr NOT IN ('H', 'D', 'A') GROUP BY ftr
