"""Compute Elo ratings by replaying each division's matches in date order.

All matches on a date use the ratings from before that date. Each team's rating is then updated from its mean
residual (actual minus expected score), so matches on the same date are independent and only dates are sequential.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.scoring import is_known_result
from touchline.models.staging import stg_matches_query
from touchline.operators.blocks import (
    find_oversized_groups,
    map_blocks,
    factorize_rows,
    stack_columns,
)
from touchline.operators.keyed import lookup_join
from touchline.session import LoopState, block_rows, materialize, scratch_folder

INITIAL_RATING = 1500.0
K_FACTOR = 20.0
# The rating difference that corresponds to odds of ten to one.
RATING_SCALE = 400.0

_TEAM_KEYS = ["division", "team"]
_RATINGS_SCHEMA = (
    "division string, team string, matches bigint, rating double, earlier_peak double"
)


def elo_ratings(matches: DataFrame) -> DataFrame:
    """Return each team's final and peak rating in every division it has played in.

    Oversized divisions are split by date into stages of bounded size, and oversized dates are further split into
    hash buckets (`piece`). Stages run sequentially, each processing all divisions and buckets in parallel from the
    previous stage's ratings. Results are exact at any input size, and there are never more stages than dates.
    """
    games = (
        matches.where(is_known_result() & (F.col("home_team") != F.col("away_team")))
        .selectExpr(
            "division",
            "unix_date(match_date) AS day",
            "home_team",
            "away_team",
            "1L AS matches",
            "CASE result WHEN 'H' THEN 1D WHEN 'D' THEN 0.5D ELSE 0D END AS home_score",
        )
        .dropna(subset=["division", "day"])
    )
    oversized = find_oversized_groups(matches, "division")
    single_stage_games = (
        games
        if oversized is None
        else lookup_join(games, oversized, ["division"], "left_anti")
    )
    ratings = _compute_stage_ratings(
        single_stage_games.withColumn("piece", F.lit(0)), None
    )
    if oversized is not None:
        running_ratings, state = None, LoopState()
        for stage in _split_into_stages(
            lookup_join(games, oversized, ["division"], "left_semi")
        ):
            running_ratings = state.advance(
                _merge_ratings(
                    _compute_stage_ratings(stage, running_ratings), running_ratings
                )
            )
        ratings = (
            ratings if running_ratings is None else ratings.unionByName(running_ratings)
        )
    return ratings.selectExpr(
        *_TEAM_KEYS,
        "matches",
        "rating",
        "greatest(rating, earlier_peak) AS peak_rating",
    )


def _split_into_stages(games: DataFrame) -> Iterator[DataFrame]:
    """Aggregate games into weighted pairings, assign hash buckets (`piece`) and yield each stage in order."""
    spark = games.sparkSession
    max_rows = block_rows(games.sparkSession)
    pairings = games.groupBy("division", "day", "home_team", "away_team")
    pairings = materialize(
        pairings.agg(
            F.count("*").alias("matches"), F.avg("home_score").alias("home_score")
        )
    )
    # Each window partition has one row per day, so its size is bounded by the number of dates.
    division_window = Window.partitionBy("division")
    offset = F.sum("count").over(division_window.orderBy("day")) - F.col("count")
    daily_counts = pairings.groupBy("division", "day").count()
    daily_counts = daily_counts.withColumns(
        {
            "blocks_before": F.floor(offset / max_rows),
            "pieces": F.ceil(F.col("count") / max_rows),
        }
    )
    stage = F.dense_rank().over(division_window.orderBy("blocks_before", "pieces"))
    stage_lookup = materialize(
        daily_counts.select("division", "day", "pieces", stage.alias("stage"))
    )

    stages_dir = f"{scratch_folder(spark, 'stages')}/rows"
    bucket = F.expr("pmod(hash(home_team, away_team), pieces)")
    bucketed = (
        lookup_join(pairings, stage_lookup, ["division", "day"], "inner")
        .withColumn("piece", bucket)
        .drop("pieces")
    )
    bucketed.write.partitionBy("stage").parquet(stages_dir)
    for stage_index in range(stage_lookup.agg(F.max("stage")).first()[0] or 0):
        yield spark.read.schema(bucketed.drop("stage").schema).parquet(
            f"{stages_dir}/stage={stage_index + 1}"
        )


def _compute_stage_ratings(
    games: DataFrame, prior_ratings: DataFrame | None
) -> DataFrame:
    """Compute one stage's ratings, with a row for each team and bucket it played in."""
    for side in ("home", "away"):
        if prior_ratings is None:
            games = games.withColumn(f"{side}_rating", F.lit(INITIAL_RATING))
        else:
            side_ratings = prior_ratings.selectExpr(
                "division", f"team AS {side}_team", f"rating AS {side}_rating"
            )
            games = lookup_join(
                games, side_ratings, ["division", f"{side}_team"]
            ).fillna(INITIAL_RATING, f"{side}_rating")
    return map_blocks(games, ["division", "piece"], _replay, _RATINGS_SCHEMA)


def _merge_ratings(
    stage_ratings: DataFrame, prior_ratings: DataFrame | None
) -> DataFrame:
    """Merge a stage into the prior ratings, weighting buckets by match count as a daily update is a per-match mean."""
    ratings = stage_ratings.withColumn("weight", F.col("matches"))
    ratings = (
        ratings
        if prior_ratings is None
        else ratings.unionByName(prior_ratings, allowMissingColumns=True)
    )
    return ratings.groupBy(*_TEAM_KEYS).agg(
        F.expr("sum(matches) AS matches"),
        F.expr("coalesce(sum(weight * rating) / sum(weight), max(rating)) AS rating"),
        F.expr("max(earlier_peak) AS earlier_peak"),
    )


def _replay(games: pa.Table) -> pa.Table:
    """Apply Elo updates to a batch of blocks, with one vectorized step per date."""
    games = games.sort_by("day")
    divisions = stack_columns(games, "division", "division")
    teams = stack_columns(games, "home_team", "away_team")
    team_codes, unique_indices = factorize_rows(divisions, teams)
    rating = stack_columns(games, "home_rating", "away_rating").to_numpy()[
        unique_indices
    ]
    peak = rating.copy()
    matches = np.tile(games["matches"].to_numpy(), (2, 1))

    date_boundaries = np.flatnonzero(np.diff(games["day"])) + 1
    columns = (team_codes.reshape(2, -1), matches, games["home_score"].to_numpy())
    for sides, weights, home_score in zip(
        *(np.split(column, date_boundaries, axis=-1) for column in columns)
    ):
        home_rating, away_rating = rating[sides]
        residual = home_score - 1 / (
            1 + 10 ** ((away_rating - home_rating) / RATING_SCALE)
        )
        active_teams, inverse_indices = np.unique(sides.ravel(), return_inverse=True)
        peak[active_teams] = np.maximum(peak[active_teams], rating[active_teams])
        residual_sums = np.bincount(
            inverse_indices, (weights * [residual, -residual]).ravel()
        )
        rating[active_teams] += (
            K_FACTOR * residual_sums / np.bincount(inverse_indices, weights.ravel())
        )

    match_counts = np.bincount(team_codes, matches.ravel()).astype(np.int64)
    key_columns = {
        "division": divisions.take(unique_indices),
        "team": teams.take(unique_indices),
    }
    return pa.table(
        key_columns | {"matches": match_counts, "rating": rating, "earlier_peak": peak}
    )


def elo_ratings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Elo ratings per team and division."""
    return elo_ratings(stg_matches_query(spark, data_dir))
