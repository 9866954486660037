WITH ages AS (
    SELECT checked_at, (SELECT max(ingested_at) FROM raw_matches) AS max_loaded_at,
        (epoch_us(checked_at) - epoch_us((SELECT max(ingested_at) FROM raw_matches))) / 1e6 AS seconds
    FROM (
        VALUES (TIMESTAMPTZ '2026-03-05 14:00:00+00'), (TIMESTAMPTZ '2026-03-09 14:00:00+00'),
            (TIMESTAMPTZ '2026-03-12 14:00:00+00')
    ) clocks(checked_at)
)
SELECT checked_at, max_loaded_at, floor(seconds)::BIGINT AS age_seconds,
    CASE WHEN seconds <= 4 * 86400 THEN 'pass' WHEN seconds <= 8 * 86400 THEN 'warn' ELSE 'error' END AS status
FROM ages
