SELECT *,
    make_timestamp(epoch_us(ingested_at))::DATE AS load_date,
    CASE WHEN regexp_full_match(date_raw, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT ends_with(date_raw, '0000')
        THEN try_strptime(date_raw, '%d/%m/%Y')::DATE END AS match_date,
    load_date - match_date AS lag_days,
    (epoch_us(ingested_at) - epoch_us(match_date)) / 3.6e9 AS lag_hours
FROM raw_matches
