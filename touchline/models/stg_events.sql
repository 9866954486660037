-- uses: parsed_events
SELECT match_id, event_id,
    try_cast(regexp_extract(json_extract(doc, '$.index'), '^-?[0-9]+$') AS INTEGER) AS event_index,
    try_cast(regexp_extract(json_extract(doc, '$.period'), '^-?[0-9]+$') AS INTEGER) AS period,
    try_cast(regexp_extract(json_extract(doc, '$.minute'), '^-?[0-9]+$') AS INTEGER) AS match_minute,
    try_cast(regexp_extract(json_extract(doc, '$.second'), '^-?[0-9]+$') AS INTEGER) AS match_second,
    CASE WHEN json_type(doc, '$.type.name') = 'VARCHAR' THEN doc ->> '$.type.name' END AS event_type,
    try_cast(regexp_extract(json_extract(doc, '$.possession'), '^-?[0-9]+$') AS INTEGER) AS possession,
    try_cast(regexp_extract(json_extract(doc, '$.possession_team.id'), '^-?[0-9]+$') AS BIGINT) AS possession_team_id,
    try_cast(regexp_extract(json_extract(doc, '$.team.id'), '^-?[0-9]+$') AS BIGINT) AS team_id,
    try_cast(regexp_extract(json_extract(doc, '$.player.id'), '^-?[0-9]+$') AS BIGINT) AS player_id,
    CASE WHEN json_type(doc, '$.player.name') = 'VARCHAR' THEN doc ->> '$.player.name' END AS player_name,
    try_cast(json_extract(doc, '$.location[0]') || '' AS DOUBLE) AS x,
    try_cast(json_extract(doc, '$.location[1]') || '' AS DOUBLE) AS y,
    CASE event_type
        WHEN 'Pass' THEN try_cast(json_extract(doc, '$.pass.end_location[0]') || '' AS DOUBLE)
        WHEN 'Carry' THEN try_cast(json_extract(doc, '$.carry.end_location[0]') || '' AS DOUBLE)
    END AS end_x,
    CASE event_type
        WHEN 'Pass' THEN try_cast(json_extract(doc, '$.pass.end_location[1]') || '' AS DOUBLE)
        WHEN 'Carry' THEN try_cast(json_extract(doc, '$.carry.end_location[1]') || '' AS DOUBLE)
    END AS end_y,
    CASE event_type
        WHEN 'Pass' THEN try_cast(regexp_extract(json_extract(doc, '$.pass.recipient.id'), '^-?[0-9]+$') AS BIGINT)
    END AS recipient_id,
    CASE event_type
        WHEN 'Pass' THEN CASE WHEN json_type(doc, '$.pass.outcome.name') = 'VARCHAR'
            THEN doc ->> '$.pass.outcome.name' END
        WHEN 'Shot' THEN CASE WHEN json_type(doc, '$.shot.outcome.name') = 'VARCHAR'
            THEN doc ->> '$.shot.outcome.name' END
    END AS outcome,
    CASE event_type WHEN 'Shot' THEN try_cast(json_extract(doc, '$.shot.xg') || '' AS DOUBLE) END AS xg,
    CASE event_type
        WHEN 'Shot' THEN CASE WHEN json_type(doc, '$.shot.key_pass_id') = 'VARCHAR'
            THEN doc ->> '$.shot.key_pass_id' END
    END AS key_pass_id
FROM parsed_events
