"""Single-pass approximate aggregations over the raw match table, using bounded-size sketches."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.time import microseconds_between, utc_midnight
from touchline.models.staging import stg_matches, stg_matches_query
from touchline.sources.tables import read_table

# A theta sketch retains the 2^14 smallest hashes: exact up to that cardinality, with about 0.8% error above it.
_SKETCH_BITS = 14
_LAG_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
_MICROSECONDS_PER_HOUR = 3.6e9


def approx_season_cardinalities(matches: DataFrame) -> DataFrame:
    """Estimate distinct teams, referees and pairings per season, plus a grand total row with a null season.

    A merged theta sketch depends only on the set of values, so duplicates and row order do not affect the
    estimates. The grand total merges the per-season sketches instead of rescanning the rows.
    """

    def build_sketch(name: str, *columns: str) -> Column:
        not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
        return F.expr(
            f"theta_sketch_agg(if({not_null}, xxhash64({', '.join(columns)}), NULL), {_SKETCH_BITS}) {name}"
        )

    def estimate_cardinality(name: str, sketch_expr: str) -> Column:
        return F.expr(
            f"theta_sketch_estimate(theta_union_agg({sketch_expr}, {_SKETCH_BITS})) AS approx_{name}"
        )

    sketches = matches.groupBy("source_season").agg(
        F.count("*").alias("row_count"),
        build_sketch("home", "home_team"),
        build_sketch("away", "away_team"),
        build_sketch("referees", "referee"),
        build_sketch("pairings", "home_team", "away_team"),
    )
    # Use a global aggregate rather than a rollup so that an empty table still produces the grand total row.
    metrics = [
        F.expr("coalesce(sum(row_count), 0) AS row_count"),
        estimate_cardinality("teams", f"theta_union(home, away, {_SKETCH_BITS})"),
        estimate_cardinality("referees", "referees"),
        estimate_cardinality("pairings", "pairings"),
    ]
    return (
        sketches.groupBy("source_season")
        .agg(*metrics)
        .unionByName(sketches.agg(*metrics), allowMissingColumns=True)
    )


def approx_load_lag_quantiles(raw: DataFrame, rank_error: float = 0.0002) -> DataFrame:
    """Estimate load lag quantiles, in hours from UTC midnight on the match date, per season and overall."""
    lag_hours = (
        microseconds_between(utc_midnight("match_date"), "ingested_at")
        / _MICROSECONDS_PER_HOUR
    )
    quantiles = F.percentile_approx(
        "lag", list(_LAG_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    lags = stg_matches(raw, "ingested_at").select(
        "source_season", lag_hours.alias("lag")
    )
    # The aggregates ignore the null-lag placeholder row, but it guarantees a grand total row for an empty table.
    summary = (
        lags.union(raw.sparkSession.sql("SELECT '', double(NULL)"))
        .rollup("source_season")
        .agg(F.count("lag").alias("lags"), quantiles.alias("quantiles"))
        .where("lags > 0 OR source_season IS NULL")
    )
    columns = [
        f"quantiles[{index}] AS {name}" for index, name in enumerate(_LAG_QUANTILES)
    ]
    return summary.selectExpr("source_season", "lags", *columns)


def approx_frequent_teams(
    matches: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find team names with at least `min_share` of all appearances; none below `min_share - max_error` is returned.

    No single club plays that often, so such a name is probably shared by several clubs.
    """
    # A frequent-items sketch that tracks n names has an error below 3 / n of all appearances.
    max_tracked = math.ceil(10 / max_error)
    top_k = math.ceil(1 / (min_share - max_error))
    names = matches.selectExpr("explode(array(home_team, away_team)) AS team").where(
        "team IS NOT NULL"
    )
    sketch = names.selectExpr(
        f"approx_top_k(team, {top_k}, {max_tracked}) AS top",
        "count(*) AS total_appearances",
    )
    top_teams = sketch.selectExpr(
        "inline(top) AS (team, approx_appearances)", "total_appearances"
    )
    return top_teams.where(
        F.col("approx_appearances")
        >= (min_share - max_error / 2) * F.col("total_appearances")
    )


def approx_season_cardinalities_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of teams, referees and pairings, per season and overall."""
    return approx_season_cardinalities(stg_matches_query(spark, data_dir))


def approx_load_lag_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate load lag quantiles for match results."""
    return approx_load_lag_quantiles(read_table(spark, data_dir, "raw_matches"))


def approx_frequent_teams_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unusually frequent team names, which are probably shared by unrelated clubs."""
    return approx_frequent_teams(stg_matches_query(spark, data_dir))
