"""Test the season outlook against an exhaustive enumeration of outcomes for a small synthetic league."""

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_tables_equal
from tests.made_up import create_df, march_timestamp, raw_match
from touchline.analytics import outlook
from touchline.analytics.outlook import (
    league_standings,
    simulate_season,
    season_outlook_query,
)

TEAMS = ["", "Ash", "Birch", "Cedar", "ash"]
POINTS = {"H": (3, 0), "D": (1, 1), "A": (0, 3)}
FIXTURES = list(itertools.permutations(TEAMS, 2))
REMAINING_FIXTURES = [(home, away) for home, away in FIXTURES if home < away][::2] + [
    ("Cedar", "ash"),
    ("", "ash"),
]
PLAYED_RESULTS = {
    pair: result
    for pair, result in zip(FIXTURES, random.Random(4).choices("HDA", k=20))
    if pair not in REMAINING_FIXTURES
}


def table(results: dict) -> Counter:
    points = Counter()
    for pair, result in results.items():
        points.update(dict(zip(pair, POINTS[result])))
    return points


def enumerate_season_outcomes() -> tuple[Counter, Counter, Counter]:
    def estimate_probability(home_team: str, away_team: str, result: str) -> float:
        outcomes = [
            *POINTS,
            *(
                outcome
                for (home, _), outcome in PLAYED_RESULTS.items()
                if home == home_team
            ),
        ]
        outcomes += [
            outcome
            for (_, away), outcome in PLAYED_RESULTS.items()
            if away == away_team
        ]
        return outcomes.count(result) / len(outcomes)

    expected_points = Counter()
    p_first = Counter()
    p_last = Counter()
    for results in itertools.product(POINTS, repeat=len(REMAINING_FIXTURES)):
        weight = math.prod(
            estimate_probability(*pair, result)
            for pair, result in zip(REMAINING_FIXTURES, results)
        )
        final_points = table(PLAYED_RESULTS | dict(zip(REMAINING_FIXTURES, results)))
        expected_points.update(
            {team: weight * points for team, points in final_points.items()}
        )
        for probs, agg_func in ((p_first, max), (p_last, min)):
            tied_teams = [
                team
                for team in TEAMS
                if final_points[team] == agg_func(final_points.values())
            ]
            probs.update(dict.fromkeys(tied_teams, weight / len(tied_teams)))
    return expected_points, p_first, p_last


def make_match(home_team: str | None, away_team: str, result: str, **overrides) -> dict:
    return raw_match(None, home_team, away_team, ftr=result, **overrides)


@pytest.mark.parametrize("draws_per_batch", [2**27, 25 * 700])
def test_simulation_matches_exhaustive_enumeration(spark, monkeypatch, draws_per_batch):
    monkeypatch.setattr(outlook, "_DRAWS_PER_BATCH", draws_per_batch)
    rows = [make_match(*pair, result) for pair, result in PLAYED_RESULTS.items()]
    rows += [make_match(*pair, "H") for pair in PLAYED_RESULTS] + [
        make_match(*pair, "A", ingested_at=march_timestamp(3))
        for pair in PLAYED_RESULTS
    ]
    rows += [
        make_match(*REMAINING_FIXTURES[0], "h"),
        make_match(*REMAINING_FIXTURES[1], "H", source_season="2223"),
        make_match(None, "Ash", "A"),
    ]
    rows += [
        make_match("Ash", "Ash", "H"),
        make_match("Ash", "Brich", "H"),
        make_match("Brich", "Cedar", "A"),
    ]
    rows += [
        make_match(*pair, "H", div_raw=division)
        for pair in FIXTURES
        for division in ("XC", None)
    ]
    rows += [make_match("Lone", away, "H", div_raw="E1") for away in TEAMS]

    standings = league_standings(create_df(spark, "raw_matches", rows), "2324", ["XC"])
    *league_rows, single_team_row = sorted(simulate_season(standings).collect())
    assert single_team_row == ("E1", "Lone", 0, 0, 0.0, 1.0, 1.0)
    assert [row.team for row in league_rows] == TEAMS
    expected_points, p_first, p_last = enumerate_season_outcomes()
    for row in league_rows:
        assert (row.points, row.open_fixtures) == (
            table(PLAYED_RESULTS)[row.team],
            sum(row.team in pair for pair in REMAINING_FIXTURES),
        )
        assert row.expected_points == pytest.approx(expected_points[row.team], rel=1e-9)
        assert (row.p_first, row.p_last) == pytest.approx(
            (p_first[row.team], p_last[row.team]), abs=0.02
        )


def test_probabilities_sum_to_one_and_are_independent_of_partitioning(
    spark, settings, data_root
):
    outlook_df = season_outlook_query(spark, str(data_root / "sf0.001"))
    sums = (
        outlook_df.groupBy("division").agg(F.sum("p_first"), F.sum("p_last")).collect()
    )
    assert sums and all(tuple(row[1:]) == pytest.approx((1, 1)) for row in sums)
    expected = outlook_df.toArrow()
    settings({"spark.sql.shuffle.partitions": 3})
    assert_tables_equal(
        season_outlook_query(spark, str(data_root / "sf0.001")), expected
    )
