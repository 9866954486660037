-- DuckDB would forgive a trailing comma, NaN and Infinity, so those are looked for outside the strings first.
WITH parsed AS (
    SELECT *,
        CASE WHEN NOT regexp_matches(regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
            THEN try_cast(body AS JSON) END AS doc
    FROM event_files
),
split AS (
    SELECT *, list_transform(json_extract(doc, '$[*]'), lambda element: element::VARIANT::JSON) AS elements FROM parsed
)
SELECT * EXCLUDE (body, doc),
    list_transform(elements, lambda e: CASE WHEN json_type(e, '$.id') = 'VARCHAR' THEN e ->> '$.id' END) AS ids,
    CASE
        WHEN http_status IS DISTINCT FROM 200 OR body IS NULL THEN 'fetch_failed'
        WHEN doc IS NULL THEN 'invalid_json'
        WHEN json_type(doc) != 'ARRAY' THEN 'not_array'
        WHEN list_count(ids) < len(ids) THEN 'missing_key'
    END AS reason
FROM split
