"""Sketch-based estimates stay within their documented error bounds of the exact results."""

from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_tables_equal, run_definition
from touchline.quality.estimates import (
    approx_frequent_teams,
    approx_frequent_teams_query,
    approx_load_lag_quantiles_query,
    approx_season_cardinalities,
    approx_season_cardinalities_query,
)


@pytest.fixture(params=["awkward", "sample"])
def folder(request, awkward_dir, data_root) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.01")


@pytest.fixture
def many_names(spark):
    """Return more distinct names than any sketch can hold. 'often' is 0.5% of appearances and 'seldom' is 0.39%."""
    return spark.range(200_000, numPartitions=8).selectExpr(
        "'2526' AS source_season",
        "CASE WHEN id % 100 = 0 THEN 'often' WHEN id % 128 = 1 THEN 'seldom' ELSE string(id) END AS home_team",
        "string(-id - 1) AS away_team",
        "string(id % 50000) AS referee",
    )


def test_cardinalities(spark, folder):
    matches = run_definition("stg_matches", folder).to_pylist()
    estimates = approx_season_cardinalities_query(spark, folder).collect()
    assert {row.source_season for row in estimates} == {
        match["source_season"] for match in matches
    } | {None}
    for season, row_count, *counts in estimates:
        group = [match for match in matches if season in (None, match["source_season"])]
        pairs = {(match["home_team"], match["away_team"]) for match in group}
        teams = {team for pair in pairs for team in pair}
        referees = {match["referee"] for match in group}
        exact = [
            len(teams - {None}),
            len(referees - {None}),
            sum(None not in pair for pair in pairs),
        ]
        assert row_count == len(group)
        assert counts == pytest.approx(exact, rel=0.05, abs=2)


def test_cardinalities_are_unaffected_by_duplicates_and_row_order(many_names):
    baseline_df = approx_season_cardinalities(many_names).drop("row_count")
    assert baseline_df.first()[2:] == pytest.approx((50_000, 200_000), rel=0.05)
    shuffled_df = many_names.union(many_names.where("referee < '3'")).repartition(1)
    assert_tables_equal(
        approx_season_cardinalities(shuffled_df).drop("row_count"), baseline_df
    )


def test_lag_quantiles(spark, folder):
    lag_rows = [
        row
        for row in run_definition("load_lags", folder).to_pylist()
        if row["match_date"]
    ]
    estimates = approx_load_lag_quantiles_query(spark, folder).collect()
    assert {row.source_season for row in estimates} == {
        row["source_season"] for row in lag_rows
    } | {None}
    for season, count, *quantiles in estimates:
        lags = np.array(
            [
                row["lag_hours"]
                for row in lag_rows
                if season in (None, row["source_season"])
            ]
        )
        assert count == len(lags)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                np.mean(lags < quantile) - 0.002
                <= probability
                <= np.mean(lags <= quantile) + 0.002
            )


def test_frequent_teams(spark, folder):
    exact = Counter(
        run_definition("team_sides", folder)["team"].drop_null().to_pylist()
    )
    rows = approx_frequent_teams_query(spark, folder).collect()
    assert {
        team for team, count in exact.items() if count >= 0.005 * exact.total()
    } <= {row.team for row in rows}
    for team, estimate, total in rows:
        assert total == exact.total()
        assert exact[team] >= 0.004 * total
        assert abs(estimate - exact[team]) <= 0.001 * total


def test_frequent_teams_when_cardinality_exceeds_sketch_capacity(many_names):
    assert list(map(tuple, approx_frequent_teams(many_names).collect())) == [
        ("often", pytest.approx(2000, abs=400), 400_000)
    ]
