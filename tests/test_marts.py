"""Test the marts against hand-calculated results for a seven-match league."""

import pytest

from tests.made_up import (
    FIRST_SEASON_CSV,
    SECOND_SEASON_CSV,
    create_df,
    raw_match,
    result_files,
)
from touchline.models.marts import home_away_splits, preview, team_form
from touchline.models.staging import stg_matches
from touchline.plans.build import build_warehouse
from touchline.plans.results_load import load_results
from touchline.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def league(spark):
    warehouse = Warehouse.scratch(spark)
    load_results(warehouse, result_files(spark, FIRST_SEASON_CSV, SECOND_SEASON_CSV))
    return build_warehouse(warehouse)


def test_surrogate_keys(league):
    first_match = league.read("fct_matches").orderBy("match_date").first()
    assert first_match.match_id == "6e30f3dcda4c1c63bb1be35739d731c0"
    assert first_match.home_team_id == "bebd38011265cc9ca332791054106ef5"
    assert dict(league.read("dim_teams").collect())[first_match.home_team_id] == "Ash"


def test_form_uses_five_match_rolling_window_across_seasons(league):
    form = {}
    for row in league.read("team_form").orderBy("match_date").collect():
        form.setdefault(row.team, []).append((row.points_last_5, row.goal_diff_last_5))
    assert form == {
        "Ash": [(3, 2), (4, 2), (4, 1), (7, 4), (8, 4), (5, 1)],
        "Birch": [(0, -2), (0, -5), (1, -5), (4, -5)],
        "Cedar": [(1, 0), (4, 1), (7, 2), (7, 2)],
    }


def test_home_away_splits(league):
    assert sorted(map(tuple, league.read("home_away_splits").collect())) == [
        ("Ash", "away", 3, 1, 1, 1, 5, 3, 4, 1.33),
        ("Ash", "home", 3, 1, 1, 1, 3, 2, 4, 1.33),
        ("Birch", "away", 2, 0, 1, 1, 1, 3, 1, 0.5),
        ("Birch", "home", 2, 1, 0, 1, 0, 3, 3, 1.5),
        ("Cedar", "away", 2, 1, 0, 1, 1, 0, 3, 1.5),
        ("Cedar", "home", 2, 1, 1, 0, 3, 2, 4, 2.0),
    ]


def test_written_marts_match_declared_schemas(spark, league):
    for name, declared in league.read_all().items():
        assert spark.read.parquet(league.path(name)).dtypes == declared.dtypes


def test_average_points_round_half_up(spark):
    scores = ["1-0"] * 67 + ["0-1"] * 133
    raw = create_df(
        spark,
        "raw_matches",
        [raw_match("1/1/2024", "Ash", "Birch", score) for score in scores],
    )
    ash = home_away_splits(stg_matches(raw)).where("team = 'Ash'").first()
    assert (ash.points, ash.matches_played, ash.avg_points_per_match) == (
        201,
        200,
        1.01,
    )


def test_form_window_length_is_configurable(spark):
    raw = create_df(
        spark,
        "raw_matches",
        [raw_match(f"{day}/1/2024", "Ash", "Birch") for day in range(1, 5)],
    )
    form = (
        team_form(stg_matches(raw), length=2)
        .where("team = 'Ash'")
        .orderBy("match_date")
    )
    assert [row.points_last_2 for row in form.collect()] == [3, 6, 6, 6]


def test_names_sort_by_code_point_with_nulls_last(spark):
    teams = create_df(spark, "team string", [("a",), (None,), ("B",)])
    assert [row.team for row in preview(teams, ["team"]).collect()] == ["B", "a", None]
