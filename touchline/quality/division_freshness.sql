-- uses: load_lags
SELECT div_raw AS division, count(*) AS row_count, max(ingested_at) AS max_loaded_at,
    CASE
        WHEN max_loaded_at < TIMESTAMPTZ '2026-02-23 14:00:00+00' THEN 'error'
        WHEN max_loaded_at < TIMESTAMPTZ '2026-02-27 14:00:00+00' THEN 'warn'
        ELSE 'pass'
    END AS status,
    count(*) FILTER (lag_days > 4) AS late_rows, max(lag_days)::INTEGER AS max_lag_days
FROM load_lags
GROUP BY div_raw
