-- uses: team_histories
WITH marked AS (
    SELECT team, match_no, max(match_no) OVER (PARTITION BY team) AS matches,
        unnest(['win', 'unbeaten', 'winless']) AS kind, unnest([points = 3, points >= 1, points < 3]) AS holds
    FROM team_histories
    WHERE team IS NOT NULL AND match_date IS NOT NULL
),
runs AS (
    SELECT team, matches, kind, count(*) FILTER (holds) AS length, max(match_no) = matches AS is_last
    FROM (SELECT *, match_no - row_number() OVER (PARTITION BY team, kind, holds ORDER BY match_no) AS run FROM marked)
    GROUP BY team, matches, kind, holds, run
)
SELECT team, matches,
    max(length) FILTER (kind = 'win') AS longest_win_run,
    max(length) FILTER (kind = 'unbeaten') AS longest_unbeaten_run,
    max(length) FILTER (kind = 'winless') AS longest_winless_run,
    max(length) FILTER (kind = 'unbeaten' AND is_last) AS current_unbeaten_run
FROM runs
GROUP BY ALL
