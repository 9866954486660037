-- DuckDB would forgive a trailing comma, NaN and Infinity, so those are looked for outside the strings first.
-- The way through VARIANT keeps the last of repeated keys.
WITH parsed AS (
    SELECT *,
        CASE WHEN NOT regexp_matches(regexp_replace(match_json, '"(?:[^"\\]|\\.)*"', '""', 'g'),
            '(?i),\s*[\]}]|nan|inf')
            THEN try_cast(match_json AS JSON)::VARIANT::JSON END AS doc
    FROM raw_match_docs
)
SELECT match_id, competition_id, season_id,
    CASE WHEN regexp_full_match(doc ->> '$.match_date',
        '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND (doc ->> '$.match_date') >= '0001'
        THEN try_cast(doc ->> '$.match_date' AS DATE) END AS match_date,
    try_cast(regexp_extract(json_extract(doc, '$.match_week'), '^-?[0-9]+$') AS INTEGER) AS match_week,
    try_cast(regexp_extract(json_extract(doc, '$.home_team.id'), '^-?[0-9]+$') AS BIGINT) AS home_team_id,
    CASE WHEN json_type(doc, '$.home_team.name') = 'VARCHAR' THEN doc ->> '$.home_team.name' END AS home_team,
    try_cast(regexp_extract(json_extract(doc, '$.away_team.id'), '^-?[0-9]+$') AS BIGINT) AS away_team_id,
    CASE WHEN json_type(doc, '$.away_team.name') = 'VARCHAR' THEN doc ->> '$.away_team.name' END AS away_team,
    try_cast(regexp_extract(json_extract(doc, '$.home_score'), '^-?[0-9]+$') AS INTEGER) AS home_score,
    try_cast(regexp_extract(json_extract(doc, '$.away_score'), '^-?[0-9]+$') AS INTEGER) AS away_score,
    CASE WHEN json_type(doc, '$.referee.name') = 'VARCHAR' THEN doc ->> '$.referee.name' END AS referee
FROM parsed
