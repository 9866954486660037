"""Season projections: each team's expected points and probability of finishing first or last."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.analytics.standings import CURRENT_SEASON
from touchline.functions.scoring import (
    DRAW_POINTS,
    RESULT_CODES,
    WIN_POINTS,
    is_known_result,
    match_points,
)
from touchline.operators.keyed import first_row_per_key, lookup_join
from touchline.session import materialize, shuffle_partitions
from touchline.sources.tables import read_table

CUP_DIVISIONS = ("XC",)

_TEAM_KEYS = ["division", "team"]
_SIMULATION_SCHEMA = (
    "division string, team string, points bigint, open_fixtures bigint, expected_points double, "
    "firsts double, lasts double"
)
# Home and away points for each result code.
_HOST_POINTS, _VISITOR_POINTS = np.array(
    [[WIN_POINTS, DRAW_POINTS, 0], [0, DRAW_POINTS, WIN_POINTS]], np.int8
)
# A division's trials are split into batches of roughly this many random samples.
_DRAWS_PER_BATCH = 2**27


def league_standings(
    raw_matches: DataFrame, season: str, cups: Sequence[str], min_opponents: int = 3
) -> DataFrame:
    """Compute a season's standings, with one row per league and team.

    Teams need at least `min_opponents` distinct opponents in a league, which filters out misspelled names. Each
    team hosts every other team once, and duplicate fixtures resolve to the earliest ingested result. A row holds
    the league's `size`, the team's `points` and `open_fixtures`, its counts per result code (`at_home` and
    `away`), and the opponents it has `hosted`.
    """
    is_league_match = (
        (F.col("source_season") == season)
        & F.isnotnull("div_raw")
        & ~F.col("div_raw").isin(*cups)
    )
    results = raw_matches.where(
        is_league_match
        & (F.col("hometeam") != F.col("awayteam"))
        & is_known_result("ftr")
    )
    deduplicated = first_row_per_key(
        results, ["div_raw", "hometeam", "awayteam"], ["ingested_at", "ftr"]
    )
    unpivot_expr = "stack(2, 'home', hometeam, awayteam, 'away', awayteam, hometeam) AS (venue, team, opponent)"
    sides = materialize(
        deduplicated.selectExpr("div_raw AS division", "ftr AS result", unpivot_expr)
    )
    opponent_counts = sides.groupBy(*_TEAM_KEYS).agg(
        F.count_distinct("opponent").alias("opponents")
    )
    teams = materialize(
        opponent_counts.where(F.col("opponents") >= min_opponents).select(*_TEAM_KEYS)
    )

    def count_results(venue: str) -> Column:
        return F.array(
            *(
                F.expr(f"count_if(venue = '{venue}' AND result = '{code}')")
                for code in RESULT_CODES
            )
        )

    # Null out results against excluded opponents instead of dropping the rows, so every team stays in the output.
    flagged = lookup_join(
        sides,
        teams.selectExpr("division", "team AS opponent", "true AS counts"),
        ["division", "opponent"],
    )
    team_totals = (
        flagged.withColumn("result", F.when(F.col("counts"), F.col("result")))
        .groupBy(*_TEAM_KEYS)
        .agg(
            F.sum(match_points()).alias("points"),
            F.count("result").alias("decided"),
            count_results("home").alias("at_home"),
            count_results("away").alias("away"),
            F.expr(
                "collect_list(opponent) FILTER (WHERE counts AND venue = 'home') AS hosted"
            ),
        )
    )
    league_sizes = teams.groupBy("division").agg(F.count("*").alias("size"))
    standings = lookup_join(
        team_totals.join(teams, _TEAM_KEYS), league_sizes, ["division"], "inner"
    )
    return standings.withColumn(
        "open_fixtures", F.expr("2 * (size - 1) - decided")
    ).drop("decided")


def simulate_season(standings: DataFrame, trials: int = 10_000) -> DataFrame:
    """Run a Monte Carlo simulation of the remaining fixtures in the output of `league_standings`.

    A result's probability is proportional to one plus its count in the home team's home matches and the away
    team's away matches. Tied teams split a position equally. `expected_points` is exact, while `p_first` and
    `p_last` have a standard error of at most 0.5 / sqrt(trials). Sampling is seeded by division and batch, so
    results are reproducible on any cluster.

    Remaining fixtures are never expanded into rows. Each task holds one row per team in a league, and a large
    league's trials are distributed across many tasks.
    """
    if trials < 1:
        raise ValueError("There must be at least one trial")
    batch_size = f"greatest({_DRAWS_PER_BATCH} div (size * size), 1)"
    batches = standings.withColumn(
        "first_trial", F.expr(f"explode(sequence(0L, {trials - 1}L, {batch_size}))")
    ).withColumns(
        {
            "trials": F.expr(f"least({batch_size}, {trials} - first_trial)"),
            "seed": F.xxhash64("division", "first_trial"),
        }
    )
    # The rows are small but expensive to process, so AQE must not coalesce these partitions.
    partitioned = batches.repartition(
        shuffle_partitions(standings.sparkSession), "division", "first_trial"
    )
    simulated = partitioned.groupBy("division", "first_trial").applyInArrow(
        _simulate_batch, _SIMULATION_SCHEMA
    )
    return simulated.groupBy(*_TEAM_KEYS, "points", "open_fixtures").agg(
        F.max("expected_points").alias("expected_points"),
        (F.sum("firsts") / trials).alias("p_first"),
        (F.sum("lasts") / trials).alias("p_last"),
    )


def _simulate_batch(league: pa.Table) -> pa.Table:
    """Simulate one batch for a league, vectorized across trials."""
    league = league.sort_by("team")
    trials = league["trials"][0].as_py()
    rng = np.random.default_rng(league["seed"][0].as_py() % 2**64)
    expected_points = league["points"].to_numpy().astype(np.float64)
    final_points = np.repeat(expected_points.astype(np.int32)[:, None], trials, axis=1)
    for home_index, away_indices, probs in _remaining_fixtures(league):
        expected_points[home_index] += (probs @ _HOST_POINTS).sum()
        expected_points[away_indices] += probs @ _VISITOR_POINTS
        samples = rng.random((len(away_indices), trials), np.float32)
        cdf = probs.cumsum(axis=1, dtype=np.float32)
        outcomes = (samples >= cdf[:, :1]).astype(np.int8) + (samples >= cdf[:, 1:2])
        final_points[home_index] += _HOST_POINTS.take(outcomes).sum(
            axis=0, dtype=np.int32
        )
        final_points[away_indices] += _VISITOR_POINTS.take(outcomes)

    def count_finishes(target_points: np.ndarray) -> np.ndarray:
        at_target = final_points == target_points
        return at_target @ (1 / at_target.sum(axis=0))

    passthrough_columns = {
        name: league[name] for name in (*_TEAM_KEYS, "points", "open_fixtures")
    }
    finishes = {
        "firsts": count_finishes(final_points.max(axis=0)),
        "lasts": count_finishes(final_points.min(axis=0)),
    }
    return pa.table(
        passthrough_columns | {"expected_points": expected_points} | finishes
    )


def _remaining_fixtures(
    league: pa.Table,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each team's row index, the indices of teams it has yet to host, and the result probabilities."""
    home_counts, away_counts = (
        pc.list_flatten(league[name]).to_numpy().reshape(len(league), -1)
        for name in ("at_home", "away")
    )
    hosted_indices = pc.index_in(
        pc.list_flatten(league["hosted"]), league["team"]
    ).to_numpy()
    end_offsets = np.cumsum(pc.list_value_length(league["hosted"]).to_numpy())
    for home_index, played_indices in enumerate(
        np.split(hosted_indices, end_offsets[:-1])
    ):
        away_indices = np.delete(
            np.arange(len(league)), np.append(played_indices, home_index)
        )
        weights = 1 + home_counts[home_index] + away_counts[away_indices]
        yield home_index, away_indices, weights / weights.sum(axis=1, keepdims=True)


def season_outlook_query(
    spark: SparkSession, data_dir: str, season: str = CURRENT_SEASON
) -> DataFrame:
    """Return each league team's expected final points and probability of finishing the season first or last."""
    return simulate_season(
        league_standings(
            read_table(spark, data_dir, "raw_matches"), season, CUP_DIVISIONS
        )
    )
