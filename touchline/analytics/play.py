"""Aggregations of staged events by player and season, and by possession chain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.models.documents import stg_events_query
from touchline.operators.keyed import lookup_join
from touchline.sources.tables import read_table

_PLAYER_MEASURES = [
    "passes",
    "passes_completed",
    "shots",
    "goals",
    "xg",
    "assists",
    "xg_assisted",
]


def player_season_stats(events: DataFrame, match_documents: DataFrame) -> DataFrame:
    """Aggregate passing, shooting and chance creation stats by player, competition and season."""
    # Emit each shot twice, keyed by its own event ID and by its key pass ID. Grouping by that key then
    # combines each pass with the shots it assisted while parsing the payloads only once.
    keyed_events = events.selectExpr(
        *["match_id", "player_id", "xg"],
        "event_type <=> 'Pass' AS pass",
        "event_type <=> 'Pass' AND outcome IS NULL AS completed",
        "event_type <=> 'Shot' AS shot",
        "event_type <=> 'Shot' AND outcome <=> 'Goal' AS goal",
        "stack(2, event_id, true, key_pass_id, false) AS (filed_under, own)",
    ).where("filed_under IS NOT NULL")
    action_columns = ["player_id", "pass", "completed", "shot", "goal", "xg"]
    actions = keyed_events.groupBy("match_id", "filed_under").agg(
        *[F.expr(f"max(if(own, {name}, NULL)) AS {name}") for name in action_columns],
        F.expr("count_if(NOT own AND goal) AS goals_set_up"),
        F.expr("sum(if(own, NULL, xg)) AS xg_set_up"),
    )
    appearances = (
        actions.where("player_id IS NOT NULL")
        .groupBy("match_id", "player_id")
        .agg(
            F.count_if("pass").alias("passes"),
            F.count_if("completed").alias("passes_completed"),
            F.count_if("shot").alias("shots"),
            F.count_if("goal").alias("goals"),
            F.expr("coalesce(sum(xg), 0) AS xg"),
            F.expr("sum(if(pass, goals_set_up, 0)) AS assists"),
            F.expr("coalesce(sum(if(pass, xg_set_up, 0)), 0) AS xg_assisted"),
        )
    )
    return (
        lookup_join(
            appearances,
            match_documents.select("match_id", "competition_id", "season_id"),
            ["match_id"],
            "inner",
        )
        .groupBy("competition_id", "season_id", "player_id")
        .agg(
            F.count("*").alias("matches"),
            *[F.sum(name).alias(name) for name in _PLAYER_MEASURES],
        )
    )


def possession_chains(events: DataFrame) -> DataFrame:
    """Summarize each possession chain: team, duration, start and end x, passes, shots, xG and outcome."""
    possession_keys = ["match_id", "possession", "possession_team_id"]
    sort_key = "(event_index IS NULL, event_index, event_id)"
    possession_events = events.dropna(subset=possession_keys).selectExpr(
        *possession_keys,
        "60L * match_minute + match_second AS clock",
        "team_id = possession_team_id AND event_type = 'Pass' AS own_pass",
        "team_id = possession_team_id AND event_type = 'Shot' AS own_shot",
        f"if(team_id = possession_team_id AND x IS NOT NULL, {sort_key}, NULL) AS turn",
        *["x", "xg", "outcome"],
    )
    return possession_events.groupBy(*possession_keys).agg(
        F.expr("count(*) AS event_count"),
        F.expr("max(clock) - min(clock) AS duration_seconds"),
        F.expr("count_if(own_pass) AS passes"),
        F.expr("count_if(own_shot) AS shots"),
        F.expr("coalesce(sum(if(own_shot, xg, 0)), 0) AS xg"),
        F.expr("count_if(own_shot AND outcome = 'Goal') > 0 AS scored"),
        F.expr("min_by(x, turn) AS first_x"),
        F.expr("max_by(x, turn) AS last_x"),
    )


def player_season_stats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passing, shooting and chance creation stats by player, competition and season."""
    return player_season_stats(
        stg_events_query(spark, data_dir), read_table(spark, data_dir, "raw_match_docs")
    )


def possession_chains_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per possession chain."""
    return possession_chains(stg_events_query(spark, data_dir))
