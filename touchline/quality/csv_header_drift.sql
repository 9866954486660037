WITH layouts AS (
    SELECT regexp_replace(split_part(body, chr(10), 1), '^\x{FEFF}|\r$', '', 'g') AS header,
        count(*) AS files, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM result_files
    WHERE http_status = 200 AND body IS NOT NULL
    GROUP BY ALL
),
named AS (
    SELECT *,
        list_transform(
            regexp_extract_all(',' || header, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda text: if(starts_with(text, '"'), replace(text[2:-2], '""', '"'), text)
        ) AS names,
        split(
            'Div Date Time HomeTeam AwayTeam FTHG FTAG FTR HTHG HTAG HTR Referee HS AS HST AST HF AF HC AC HY AY HR AR',
            ' '
        ) AS kept
    FROM layouts
)
SELECT header, files, first_seen, last_seen,
    coalesce(array_to_string(list_filter(kept, lambda name: NOT list_contains(names, name)), ','), '')
        AS missing_columns,
    list_unique(list_filter(names, lambda name: name != '' AND NOT list_contains(kept, name)))::INTEGER AS extra_columns
FROM named
