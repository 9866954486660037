-- uses: stg_matches
WITH carded AS (
    SELECT referee, home_yellow_cards::BIGINT + home_red_cards AS home,
        away_yellow_cards::BIGINT + away_red_cards AS away,
        avg(home + away) OVER (PARTITION BY division, source_season) AS norm
    FROM stg_matches
    WHERE COLUMNS('_cards$') >= 0
)
SELECT referee, count(*) AS matches, sum(home)::BIGINT AS home_cards, sum(away)::BIGINT AS away_cards,
    avg(home + away) AS cards_per_match, sum(home + away) / nullif(sum(norm), 0) AS strictness
FROM carded
WHERE referee IS NOT NULL
GROUP BY referee
