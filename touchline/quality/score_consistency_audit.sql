-- uses: stg_matches
WITH rules AS (
    SELECT match_id, division, match_date, home_team, away_team,
        m.result IN ('H', 'D', 'A') AND m.result != ['A', 'D', 'H'][sign(home_goals::BIGINT - away_goals) + 2]
            AS result,
        m.result_ht IN ('H', 'D', 'A')
            AND m.result_ht != ['A', 'D', 'H'][sign(home_goals_ht::BIGINT - away_goals_ht) + 2] AS result_ht,
        home_goals_ht > home_goals OR away_goals_ht > away_goals AS half_time_goals,
        home_shots_on_target > home_shots OR away_shots_on_target > away_shots AS shots_on_target,
        least(*COLUMNS('^(home|away)_(goals|shots|corners|yellow|red)')) < 0 AS negative_count
    FROM stg_matches m
)
SELECT * EXCLUDE (broken)
FROM rules UNPIVOT (broken FOR rule_name IN (result, result_ht, half_time_goals, shots_on_target, negative_count))
WHERE broken
