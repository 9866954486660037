-- uses: team_sides
SELECT team, source_season, count(*) AS matches, sum(goals_for)::BIGINT AS goals,
    sum(if(at_home, home_shots, away_shots))::BIGINT AS shots,
    sum(if(at_home, home_shots_on_target, away_shots_on_target))::BIGINT AS shots_on_target,
    sum(if(at_home, away_shots, home_shots))::BIGINT AS shots_against,
    shots_on_target / nullif(shots, 0) AS accuracy, goals / nullif(shots, 0) AS conversion_rate,
    shots / nullif(shots + shots_against, 0) AS shot_share
FROM team_sides
WHERE team IS NOT NULL AND COLUMNS('^(home|away)_(goals|shots|shots_on_target)$') IS NOT NULL
GROUP BY team, source_season
