-- DuckDB would forgive a trailing comma, NaN and Infinity, so those are looked for outside the strings first.
-- The way through VARIANT keeps the last of repeated keys.
SELECT *,
    CASE WHEN NOT regexp_matches(regexp_replace(event_json, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
        THEN try_cast(event_json AS JSON)::VARIANT::JSON END AS doc
FROM raw_event_docs
