-- uses: stg_events, parsed_events
WITH RECURSIVE members AS (
    SELECT match_id, event_id, NULL::VARCHAR AS field_path, doc AS member
    FROM parsed_events
    UNION ALL
    SELECT match_id, event_id, concat(field_path || '.', unnest(json_keys(member))), unnest(json_extract(member, '$.*'))
    FROM members
    WHERE json_type(member) = 'OBJECT'
)
SELECT event_type, field_path,
    CASE
        WHEN json_type(member) = 'VARCHAR' THEN 'string'
        WHEN json_type(member) IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(json_type(member))
        ELSE 'number'
    END AS json_type,
    count(DISTINCT (match_id, event_id)) AS event_count, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM members JOIN stg_events USING (match_id, event_id) JOIN raw_event_docs USING (match_id, event_id)
WHERE field_path IS NOT NULL
GROUP BY ALL
