"""Declared data quality checks for the five models, and queries that return the failing rows."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.errors import ChecksFailed
from touchline.functions.scoring import RESULT_CODES, own
from touchline.models.marts import dim_teams, fct_matches, form_inputs, home_away_splits
from touchline.models.staging import stg_matches, stg_matches_query, explode_venues
from touchline.operators.checks import (
    Check,
    check_accepted_values,
    check_not_null,
    check_relationships,
    check_unique,
    evaluate_checks,
)
from touchline.sources.tables import read_table

NOT_NULL = {
    "stg_matches": ["match_id", "match_date", "home_team", "away_team", "result"],
    "dim_teams": ["team_id", "team_name"],
    "fct_matches": ["match_id", "home_team_id", "away_team_id"],
    "team_form": ["match_id"],
    "home_away_splits": ["team"],
}
UNIQUE = {
    "stg_matches": ["match_id"],
    "dim_teams": ["team_id", "team_name"],
    "fct_matches": ["match_id"],
}

DECLARED_CHECKS = (
    *[
        Check(model, column, "not_null")
        for model, columns in NOT_NULL.items()
        for column in columns
    ],
    *[
        Check(model, column, "unique")
        for model, columns in UNIQUE.items()
        for column in columns
    ],
    Check("stg_matches", "result", "accepted_values", accepted=RESULT_CODES),
    Check(
        "fct_matches", "home_team_id", "relationships", parent=("dim_teams", "team_id")
    ),
    Check(
        "fct_matches", "away_team_id", "relationships", parent=("dim_teams", "team_id")
    ),
)

# Columns that identify a failing row, and a mapping from their model-specific names.
_ROW_ID_COLUMNS = ["match_id", "match_date", "team", "opponent"]
_ROW_ID_ALIASES = {"home_team": "team", "team_name": "team", "away_team": "opponent"}

LAGGING_DIMENSION_AS_OF = datetime(2025, 7, 1, tzinfo=UTC)


def build_unmaterialized_models(staged: DataFrame) -> dict[str, DataFrame]:
    """Return the five models as lazy DataFrames, for validating raw data before anything is materialized.

    `team_form` includes every row but omits the rolling sums, which no declared check uses.
    """
    return {
        "stg_matches": staged,
        "dim_teams": dim_teams(staged),
        "fct_matches": fct_matches(staged),
        "team_form": form_inputs(staged),
        "home_away_splits": home_away_splits(staged),
    }


def quality_report(
    models: Mapping[str, DataFrame], checks: Sequence[Check] = DECLARED_CHECKS
) -> DataFrame:
    """Return the failure count for each check. A failing check does not stop the others from running."""
    return evaluate_checks(models, checks)


def require_passing(report: DataFrame) -> None:
    """Raise `ChecksFailed`, listing every failed check, if the report contains any failures."""
    failed_checks = report.where("status = 'fail'").collect()
    if failed_checks:
        names = sorted(
            f"{row.model}.{row.column_name} {row.check_name} ({row.failures})"
            for row in failed_checks
        )
        raise ChecksFailed(f"{len(names)} checks failed: {', '.join(names)}")


def null_failures(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per null value in a checked column, with the columns that identify the source row."""

    def get_null_rows(model: str) -> DataFrame:
        null_rows = check_not_null(models[model], NOT_NULL[model]).withColumnsRenamed(
            _ROW_ID_ALIASES
        )
        id_columns = [name for name in _ROW_ID_COLUMNS if name in null_rows.columns]
        return null_rows.select(F.lit(model).alias("model"), "column_name", *id_columns)

    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        map(get_null_rows, NOT_NULL),
    )


def find_duplicate_keys(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return the duplicate values in columns declared unique."""
    duplicates = [
        check_unique(models[model], column).selectExpr(
            f"'{model}' AS model", f"'{column}' AS column_name", "*"
        )
        for model, columns in UNIQUE.items()
        for column in columns
    ]
    return reduce(DataFrame.union, duplicates)


def orphaned_team_keys(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return one row per fact row and venue whose team key is missing from the dimension."""
    foreign_keys = explode_venues(fact).select(
        F.expr("concat(venue, '_team_id') AS column_name"),
        "match_id",
        "match_date",
        own("team_id").alias("team_id"),
        own("team").alias("team_name"),
    )
    return check_relationships(foreign_keys, "team_id", dimension, "team_id")


def quality_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count for each of the 19 declared checks."""
    return quality_report(
        build_unmaterialized_models(stg_matches_query(spark, data_dir))
    )


def check_not_null_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that fail a not-null check."""
    return null_failures(
        build_unmaterialized_models(stg_matches_query(spark, data_dir))
    )


def check_unique_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys in the staging view, dimension table and fact table."""
    return find_duplicate_keys(
        build_unmaterialized_models(stg_matches_query(spark, data_dir))
    )


def check_accepted_values_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result codes other than home win, draw and away win, with their counts."""
    return check_accepted_values(
        stg_matches_query(spark, data_dir), "result", RESULT_CODES
    )


def check_relationships_query(
    spark: SparkSession,
    data_dir: str,
    dimension_as_of: datetime = LAGGING_DIMENSION_AS_OF,
) -> DataFrame:
    """Return the fact rows whose team keys are missing from a stale dimension built at `dimension_as_of`."""
    staged = stg_matches(read_table(spark, data_dir, "raw_matches"), "ingested_at")
    return orphaned_team_keys(
        fct_matches(staged),
        dim_teams(staged.where(F.col("ingested_at") < dimension_as_of)),
    )
