WITH counted AS (
    SELECT div_raw, date_raw, hometeam, awayteam, ftr, htr, referee, source_season,
        try_cast(
            regexp_extract(COLUMNS('^(fthg|ftag|hthg|htag|hs|as_raw|hst|ast|hc|ac|hy|ay|hr|ar)$'),
                '^ *([+-]?[0-9]+) *$', 1)
            AS INTEGER
        ) AS '\1'
    FROM raw_matches
)
SELECT md5(div_raw || date_raw || hometeam || awayteam) AS match_id,
    div_raw AS division,
    CASE WHEN regexp_full_match(date_raw, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT ends_with(date_raw, '0000')
        THEN try_strptime(date_raw, '%d/%m/%Y')::DATE END AS match_date,
    hometeam AS home_team, awayteam AS away_team,
    fthg AS home_goals, ftag AS away_goals, ftr AS result,
    hthg AS home_goals_ht, htag AS away_goals_ht, htr AS result_ht,
    CASE WHEN referee != '' THEN referee END AS referee,
    hs AS home_shots, as_raw AS away_shots, hst AS home_shots_on_target, ast AS away_shots_on_target,
    hc AS home_corners, ac AS away_corners, hy AS home_yellow_cards, ay AS away_yellow_cards,
    hr AS home_red_cards, ar AS away_red_cards, source_season
FROM counted
