"""Marts built on the event feed: shots, goals and expected goals (xG) per match, and rolling xG form."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from touchline.functions.scoring import goal_diff, opponent_value, own
from touchline.models.documents import (
    event_columns,
    may_be_of_type,
    stg_match_documents,
)
from touchline.models.marts import FORM_LENGTH
from touchline.models.staging import explode_venues
from touchline.operators.keyed import lookup_join
from touchline.operators.ordered import with_lookback
from touchline.session import materialize
from touchline.sources.tables import read_table

XG_DECIMALS = 6


def team_event_totals(event_documents: DataFrame) -> DataFrame:
    """Aggregate `shots`, `goals` and `xg` per match and team. Supports streaming input.

    `event_count` sums to the match's total number of events. Only payloads that may be shots are parsed, so
    most other events are counted under a null team.
    """
    is_shot = F.col("event_type") == "Shot"
    masked_events = event_documents.withColumn(
        "event_json", F.when(may_be_of_type("Shot"), F.col("event_json"))
    )
    return (
        event_columns(
            masked_events, "match_id", "team_id", "event_type", "outcome", "xg"
        )
        .groupBy("match_id", "team_id")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(is_shot).alias("shots"),
            F.count_if(is_shot & (F.col("outcome") == "Goal")).alias("goals"),
            F.sum("xg").alias("xg"),
        )
    )


def home_away_aggregates() -> list[Column]:
    """Return aggregate expressions that pivot `team_event_totals` by the match document's home and away teams."""
    return [
        F.expr("coalesce(sum(event_count), 0) AS event_count"),
        *[
            F.expr(
                f"coalesce(sum({measure}) FILTER (WHERE team_id = {side}_team_id), 0) AS {side}_{measure}"
            )
            for measure in ("shots", "goals", "xg")
            for side in ("home", "away")
        ],
    ]


def match_scoreboard(
    team_totals: DataFrame, matches: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return one row per match that has a document and events, passing through `extra_columns` from `matches`."""
    return (
        lookup_join(team_totals, matches, ["match_id"], "inner")
        .groupBy("match_id", *extra_columns)
        .agg(*home_away_aggregates())
    )


def xg_differential(
    match_documents: DataFrame, event_documents: DataFrame
) -> DataFrame:
    """Return each team's xG for and against in every match, alongside the actual goal difference."""
    matches = stg_match_documents(match_documents).where(
        "home_team_id IS NOT NULL AND away_team_id IS NOT NULL"
    )
    match_columns = [
        "match_date",
        "home_team_id",
        "away_team_id",
        "home_score",
        "away_score",
    ]
    return explode_venues(
        match_scoreboard(team_event_totals(event_documents), matches, *match_columns)
    ).select(
        "match_id",
        "venue",
        "match_date",
        own("team_id").alias("team_id"),
        opponent_value("team_id").alias("opponent_id"),
        own("shots").alias("shots"),
        F.round(own("xg"), XG_DECIMALS).alias("xg_for"),
        F.round(opponent_value("xg"), XG_DECIMALS).alias("xg_against"),
        F.round(own("xg") - opponent_value("xg"), XG_DECIMALS).alias("xg_diff"),
        goal_diff(own("score"), opponent_value("score")).alias("goal_diff"),
    )


def xg_form(differential: DataFrame, length: int = FORM_LENGTH) -> DataFrame:
    """Compute each team's rolling xG difference and actual goal difference over its last `length` matches."""

    def build_rolling_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - length, 0)
        return {
            "matches_in_frame": F.count("*").over(frame).cast("int"),
            f"xg_diff_last_{length}": F.round(
                F.sum("xg_diff").over(frame), XG_DECIMALS
            ),
            f"goal_diff_last_{length}": F.sum("goal_diff").over(frame),
        }

    team_matches = differential.select(
        "match_id", "venue", "team_id", "match_date", "xg_diff", "goal_diff"
    )
    sort_columns = ["match_date", "match_id", "venue"]
    return with_lookback(
        team_matches, "team_id", sort_columns, length - 1, build_rolling_columns
    ).drop("xg_diff", "goal_diff")


def xg_form_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's rolling five-match xG difference alongside its actual goal difference."""
    documents = (
        read_table(spark, data_dir, name)
        for name in ("raw_match_docs", "raw_event_docs")
    )
    return xg_form(materialize(xg_differential(*documents)))
