"""Test that the main query plans prune unused columns, parse each value once and minimise shuffles."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import get_executed_plan
from tests.made_up import (
    FIRST_SEASON_CSV,
    SECOND_SEASON_CSV,
    march_timestamp,
    result_files,
)
from touchline.catalog import all_queries
from touchline.learning.forecasts import decayed_team_rates
from touchline.operators.linear import solve_linear
from touchline.plans.form_update import update_form
from touchline.plans.refresh import refresh
from touchline.plans.results_load import load_results

QUERIES = all_queries()


def get_query_plan(spark, settings, data_dir: str, name: str) -> str:
    settings(
        {
            "spark.sql.maxMetadataStringLength": 10_000,
            "spark.sql.debug.maxToStringFields": 1000,
        }
    )
    return get_executed_plan(QUERIES[name](spark, data_dir))


@pytest.mark.parametrize(
    ("name", "columns", "shuffles"),
    [
        ("dim_teams", "hometeam awayteam", 1),
        (
            "fct_matches",
            "div_raw date_raw hometeam awayteam fthg ftag ftr hs as_raw hst ast hc ac source_season",
            0,
        ),
        ("team_form", "div_raw date_raw hometeam awayteam fthg ftag ftr", 1),
        ("home_away_splits", "hometeam awayteam fthg ftag ftr", 1),
        ("source_freshness", "ingested_at", 1),
    ],
)
def test_query_has_single_pruned_scan_and_expected_shuffles(
    spark, settings, awkward_dir, name, columns, shuffles
):
    plan = get_query_plan(spark, settings, awkward_dir, name)
    (schema,) = re.findall("ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", schema) == columns.split()
    assert plan.count("Exchange") == shuffles


@pytest.mark.parametrize(
    "name", ["possession_chains", "player_season_stats", "incomplete_matches"]
)
def test_filters_do_not_duplicate_json_parsing(spark, settings, awkward_dir, name):
    assert get_query_plan(spark, settings, awkward_dir, name).count("from_json(") == 1


@pytest.fixture
def written_plans(settings, monkeypatch) -> dict[str, str]:
    """Capture the physical plan of each Parquet write during a test, keyed by output path."""
    settings(
        {
            "spark.sql.maxMetadataStringLength": 10_000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer: DataFrameWriter, path: str) -> None:
        plans[path] = get_executed_plan(writer._df)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return plans


def test_refresh_parses_raw_rows_once(spark, warehouse, written_plans):
    refresh(
        warehouse, result_files(spark, FIRST_SEASON_CSV), march_timestamp(6)
    ).require_published()
    (staging_plan,) = (
        plan for plan in written_plans.values() if "/raw_matches/" in plan
    )
    assert (
        staging_plan.count("FileScan"),
        staging_plan.count("RLIKE(date_raw"),
        staging_plan.count("Exchange"),
    ) == (1, 1, 0)
    (report_plan,) = (
        plan for path, plan in written_plans.items() if "/quality_reports/" in path
    )
    assert (report_plan.count("FileScan"), report_plan.count("Exchange")) == (4, 2)


def test_event_ingestion_does_not_shuffle_after_explode(
    spark, awkward_dir, written_plans
):
    QUERIES["ingest_match_events"](spark, awkward_dir)
    (ingest_plan,) = (
        plan for path, plan in written_plans.items() if "/raw_event_docs/" in path
    )
    post_explode_plan, _ = ingest_plan.split("Generate")
    assert "Exchange" not in post_explode_plan and not re.search(
        "from_json|parse_?json", ingest_plan, re.IGNORECASE
    )


def test_solve_linear_does_not_reshuffle_edges_each_iteration(
    spark, settings, written_plans
):
    settings({"spark.touchline.blockRows": 4, "spark.sql.shuffle.partitions": 2})
    nodes = spark.range(6).selectExpr(
        "'ring' AS name", "id AS node", "1D AS base", "0.01D AS scale"
    )
    edges = spark.range(6).selectExpr(
        "'ring' AS name", "id AS node", "(id + 1) % 6 AS source", "1 AS weight"
    )
    assert [
        row.value for row in solve_linear(nodes, edges, "name", 0.01).collect()
    ] == pytest.approx([1 / 0.99] * 6)
    post_cache_plans = [
        plan.split("InMemoryTableScan")[0]
        for plan in written_plans.values()
        if "InMemoryTableScan" in plan
    ]
    assert len(post_cache_plans) > 2 and not any(
        "Exchange" in plan for plan in post_cache_plans
    )


def test_form_update_avoids_sort_merge_join(spark, warehouse, written_plans):
    for season_csv in (FIRST_SEASON_CSV, SECOND_SEASON_CSV):
        load_results(warehouse, result_files(spark, season_csv))
        written_plans.clear()
        update_form(warehouse)
    assert written_plans and not any(
        "SortMergeJoin" in plan for plan in written_plans.values()
    )


def test_result_model_training_rows_omit_ids_and_team_names(
    spark, awkward_dir, written_plans
):
    QUERIES["match_result_model"](spark, awkward_dir)
    (examples,) = map(spark.read.parquet, written_plans)
    training = examples.where("match_date < '2024-07-01'").select(
        "match_id", "home_team", "away_team"
    )
    assert training.distinct().collect() == [(None, None, None)]


def test_decayed_team_rates_uses_single_shuffle(spark, awkward_dir):
    assert (
        get_executed_plan(
            decayed_team_rates(QUERIES["stg_matches"](spark, awkward_dir))
        ).count("Exchange")
        == 1
    )


def test_goals_model_training_rows_have_two_features_and_omit_ids(
    spark, awkward_dir, written_plans
):
    QUERIES["match_goals_model"](spark, awkward_dir)
    (examples,) = map(spark.read.parquet, written_plans)
    assert [dtype for _, dtype in examples.dtypes].count("double") == 2
    assert examples.where("match_date < '2024-07-01'").select(
        "match_id"
    ).distinct().collect() == [(None,)]
