WITH files AS (
    SELECT *, list_transform(
        regexp_extract_all(regexp_replace(body, '^\x{FEFF}', '') || chr(10), '((?:"[^"]*"|[^"\n])*?)\r?\n', 1),
        lambda record: list_transform(
            regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda text: if(starts_with(text, '"'), replace(text[2:-2], '""', '"'), text)
        )
    ) AS records
    FROM result_files
    WHERE http_status = 200
),
lines AS (
    SELECT fetch_id, season, fetched_at, records[1] AS header,
        unnest(records[2:]) AS texts, unnest(range(len(records) - 1)) AS line_no
    FROM files
),
named_cells AS (
    SELECT fetch_id, season, fetched_at, line_no, name, arg_max(coalesce(text, ''), position) AS text
    FROM (SELECT * EXCLUDE (header, texts), unnest(header) AS name, unnest(texts) AS text,
        unnest(range(len(header))) AS position FROM lines)
    WHERE name IS NOT NULL
    GROUP BY ALL
),
bound AS (
    SELECT fetch_id, line_no, season, fetched_at,
        cell['Div'] AS div_raw, cell['Date'] AS date_raw, cell['Time'] AS time_raw, cell['HomeTeam'] AS hometeam,
        cell['AwayTeam'] AS awayteam, cell['FTHG'] AS fthg, cell['FTAG'] AS ftag, cell['FTR'] AS ftr,
        cell['HTHG'] AS hthg, cell['HTAG'] AS htag, cell['HTR'] AS htr, cell['Referee'] AS referee,
        cell['HS'] AS hs, cell['AS'] AS as_raw, cell['HST'] AS hst, cell['AST'] AS ast,
        cell['HF'] AS hf, cell['AF'] AS af, cell['HC'] AS hc, cell['AC'] AS ac,
        cell['HY'] AS hy, cell['AY'] AS ay, cell['HR'] AS hr, cell['AR'] AS ar
    FROM (SELECT fetch_id, season, fetched_at, line_no, map(list(name), list(text)) AS cell FROM named_cells
        GROUP BY ALL)
)
SELECT fetch_id, row_number() OVER (PARTITION BY fetch_id ORDER BY line_no)::INTEGER AS row_no,
    coalesce(COLUMNS(* EXCLUDE (fetch_id, line_no, season, fetched_at)), ''), season AS source_season, fetched_at
FROM bound
WHERE div_raw != ''
