"""Build the marts from the raw tables as a full refresh."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.models.expected_goals import xg_differential
from touchline.models.marts import dim_teams, fct_matches, home_away_splits, team_form
from touchline.plans.warehouse import Release, Warehouse
from touchline.session import run_concurrently

# The (team name, goals scored) SQL expression pairs for each model.
_TEAM_GOAL_COLUMNS = {
    "stg_matches": [("home_team", "home_goals"), ("away_team", "away_goals")],
    "dim_teams": [("team_name", "0")],
    "fct_matches": [("home_team", "home_goals"), ("away_team", "away_goals")],
    "team_form": [("team", "goals_for")],
    "home_away_splits": [("team", "goals_for")],
}


def build_candidate(
    warehouse: Warehouse, staged_df: DataFrame, *audit_columns: str
) -> Release:
    """Build the four marts from the staged matches and write them to an unpublished release candidate.

    The fact table is written first so that raw strings are parsed only once; the other three marts are then
    built from it concurrently. Its files also store the `audit_columns`, which the mart's schema does not expose.
    """
    candidate = warehouse.new_candidate()
    fct_matches(staged_df, *audit_columns).write.parquet(candidate.path("fct_matches"))
    fact_df = candidate.read("fct_matches")
    run_concurrently(
        warehouse.spark,
        lambda: dim_teams(fact_df).write.parquet(candidate.path("dim_teams")),
        lambda: team_form(fact_df).write.parquet(candidate.path("team_form")),
        lambda: home_away_splits(fact_df).write.parquet(
            candidate.path("home_away_splits")
        ),
    )
    return candidate


def build_warehouse(warehouse: Warehouse) -> Release:
    """Build and publish the marts without running data quality checks.

    The marts are published atomically, so a build that fails partway changes nothing and is safe to retry.
    """
    version = warehouse.releases.latest()
    warehouse.register_views()
    return warehouse.publish(
        build_candidate(warehouse, warehouse.spark.table("stg_matches")), version
    )


def build_expected_goals(warehouse: Warehouse) -> DataFrame:
    """Rebuild the `xg_differential` mart from the raw match and event documents, and return it."""
    mart = warehouse.table("xg_differential")
    version = mart.version()
    matches, events = (
        warehouse.table(name).read() for name in ("raw_match_docs", "raw_event_docs")
    )
    mart.replace(xg_differential(matches, events), version)
    return mart.read()


def describe_models(spark: SparkSession, database: str) -> DataFrame:
    """Return the materialization and control totals (rows, teams and goals) of the five registered models."""

    def compute_control_totals(
        model: str, team_goal_pairs: list[tuple[str, str]]
    ) -> DataFrame:
        table_name = model if model == "stg_matches" else f"{database}.{model}"
        materialization = (
            "view" if spark.catalog.getTable(table_name).isTemporary else "table"
        )
        stack_args = ", ".join(
            f"{side}, {team}, bigint({goals})"
            for side, (team, goals) in enumerate(team_goal_pairs)
        )
        return (
            spark.table(table_name)
            .selectExpr(
                f"stack({len(team_goal_pairs)}, {stack_args}) AS (side, team, goals)"
            )
            .select(
                F.lit(model).alias("model"),
                F.lit(materialization).alias("stored_as"),
                F.expr("count_if(side = 0) AS row_count"),
                F.expr("count(DISTINCT team) AS team_count"),
                F.expr("coalesce(sum(goals), 0) AS goals"),
            )
        )

    return reduce(
        DataFrame.union,
        [
            compute_control_totals(model, pairs)
            for model, pairs in _TEAM_GOAL_COLUMNS.items()
        ],
    )


def build_warehouse_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view and the marts in a scratch warehouse and return each model's control totals."""
    warehouse = Warehouse.scratch(
        spark, history=data_dir, database=f"touchline_{uuid.uuid4().hex[:12]}"
    )
    build_warehouse(warehouse)
    return describe_models(spark, warehouse.database)


def xg_differential_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the expected-goals mart in a scratch warehouse and return xG for and against per match."""
    return build_expected_goals(Warehouse.scratch(spark, history=data_dir))
