"""Match graph analytics: strength of schedule and connected components of comparable teams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.scoring import is_known_result
from touchline.models.staging import stg_matches_query, team_sides
from touchline.operators.graph import connected_components
from touchline.operators.keyed import lookup_join
from touchline.operators.linear import solve_linear
from touchline.operators.sizing import is_hot
from touchline.session import materialize

# The share of a rating that comes from the opponents' ratings; the rest comes from the team's own points.
SCHEDULE_WEIGHT = 0.5


def opponent_adjusted_ratings(matches: DataFrame) -> DataFrame:
    """Rate each team per season by averaging its points per match with its opponents' mean rating."""
    sides = team_sides(matches.where(is_known_result()).where("home_team != away_team"))
    is_hot_key = is_hot(sides, "team")
    # Co-locating a team's rows lets partial aggregation reduce later shuffles and helps its edges compress.
    # Only hot keys are salted, using a hash of the opponent.
    matchups = materialize(
        sides.withColumn(
            "share",
            F.lit(0) if is_hot_key is None else F.when(is_hot_key, F.hash("opponent")),
        )
        .select(
            "source_season",
            "team",
            "share",
            "opponent",
            "points",
            F.hash("division").alias("circle"),
        )
        .withColumnsRenamed({"team": "node", "opponent": "source"})
        .repartition(
            "source_season", "node", *([] if is_hot_key is None else ["share"])
        )
        .groupBy("source_season", "node", "share", "source")
        .agg(
            F.count("*").alias("weight"),
            F.sum("points").alias("points"),
            F.min("circle").alias("circle"),
        )
        .drop("share"),
        compression="zstd",
    )
    team_stats = matchups.groupBy("source_season", "node").agg(
        F.sum("weight").alias("matches"),
        F.expr("sum(points) / sum(weight) AS points_per_match"),
        # Locality hint: most of a team's edges are in the division where it plays its most frequent opponent.
        F.max_by("circle", "weight").alias("circle"),
    )
    equations = team_stats.withColumns(
        {
            "base": (1 - SCHEDULE_WEIGHT) * F.col("points_per_match"),
            "scale": SCHEDULE_WEIGHT / F.col("matches"),
        }
    )
    edges = matchups.drop("points", "circle")
    return solve_linear(
        equations, edges, "source_season", SCHEDULE_WEIGHT, near="circle"
    ).selectExpr(
        "source_season",
        "node AS team",
        "matches",
        "points_per_match",
        f"(value - base) / {SCHEDULE_WEIGHT} AS schedule_strength",
        "value AS rating",
    )


def connected_team_groups(matches: DataFrame) -> DataFrame:
    """Assign each team to its connected component in the match graph, labelled by the name that sorts first."""
    edges = matches.selectExpr(
        "coalesce(home_team, away_team) AS a", "coalesce(away_team, home_team) AS b"
    )
    teams = materialize(connected_components(edges.where("a IS NOT NULL")))
    groups = teams.groupBy("component").agg(
        F.min("node").alias("group_name"), F.count("*").alias("group_size")
    )
    return lookup_join(teams, groups, ["component"]).selectExpr(
        "node AS team", "group_name", "group_size"
    )


def opponent_adjusted_ratings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points per match by team and season, adjusted for strength of schedule."""
    return opponent_adjusted_ratings(stg_matches_query(spark, data_dir))


def connected_team_groups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's connected component. Ratings are only comparable within a component."""
    return connected_team_groups(stg_matches_query(spark, data_dir))
