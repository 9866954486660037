"""Minutes played and on-pitch goal and expected-goal totals per player and match."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.json_text import element_fields, with_document
from touchline.models.documents import event_columns
from touchline.operators.keyed import lookup_join
from touchline.schemas import EVENT_KEY
from touchline.session import materialize
from touchline.sources.tables import read_table

_PLAYER_KEYS = ["match_id", "team_id", "player_id"]


def player_minutes(event_documents: DataFrame) -> DataFrame:
    """Return entry and exit minutes, and goals and expected goals for and against, per match, team and player.

    A playing interval starts at the team's first line-up or substitution that brings the player on. It ends at the
    first later substitution that takes them off, or otherwise at the match's last event. Re-entries are ignored.
    Events are ordered by index, then id; those with a null index or minute are dropped.

    Both interval bounds are computed by aggregation, which avoids sorting a match's events in a single task.
    """
    events = materialize(_build_timeline(event_documents))
    intervals = materialize(_playing_intervals(events))
    shots = events.where("event_type = 'Shot' AND team_id IS NOT NULL").selectExpr(
        "match_id",
        "moment",
        "team_id AS shooting_team_id",
        "outcome <=> 'Goal' AS goal",
        "xg",
    )
    on_pitch_shots = lookup_join(shots, intervals, ["match_id"], "inner").where(
        "moment > came_on AND moment <= went_off"
    )
    side_filters = {
        "for": "shooting_team_id = team_id",
        "against": "shooting_team_id != team_id",
    }
    totals = on_pitch_shots.groupBy(*_PLAYER_KEYS).agg(
        *[
            F.expr(f"count_if(goal AND {condition}) AS goals_{side}")
            for side, condition in side_filters.items()
        ],
        *[
            F.expr(f"sum(xg) FILTER (WHERE {condition}) AS xg_{side}")
            for side, condition in side_filters.items()
        ],
    )
    playing_time = intervals.selectExpr(
        *_PLAYER_KEYS,
        "started",
        "came_on.match_minute AS minute_on",
        "went_off.match_minute AS minute_off",
        "greatest(bigint(went_off.match_minute) - came_on.match_minute, 0) AS minutes_played",
    )
    return playing_time.join(totals, _PLAYER_KEYS, "left").fillna(0)


def _build_timeline(event_documents: DataFrame) -> DataFrame:
    """Return events with their sort key within the match (`moment`) and the players they bring on (`coming_on`)."""
    detail_cols = ["event_type", "team_id", "player_id", "outcome", "xg"]
    replacement_field = {"replacement_id": ("substitution.replacement.id", "bigint")}
    timing_cols = ["event_index", "match_minute"]
    events = event_columns(
        event_documents,
        *EVENT_KEY,
        "event_json",
        *timing_cols,
        *detail_cols,
        **replacement_field,
    )
    # Only line-up events are parsed a second time, to extract the player list.
    with_lineup = events.dropna(subset=timing_cols).withColumn(
        "lineup", F.expr("if(event_type = 'Lineup', event_json, NULL)")
    )
    starters = element_fields("id", "bigint", "$.tactics.lineup")
    incoming_players = F.when(
        F.col("event_type") == "Substitution", F.array("replacement_id")
    ).otherwise(starters)
    sort_key = F.struct("event_index", "event_id", "match_minute").alias("moment")
    return with_document(with_lineup, "lineup").select(
        "match_id", sort_key, *detail_cols, incoming_players.alias("coming_on")
    )


def _playing_intervals(events: DataFrame) -> DataFrame:
    """Return one row per player appearance, with the interval bounds `came_on` and `went_off`."""
    entries = events.selectExpr(
        "match_id", "team_id", "explode(coming_on) AS player_id", "moment", "event_type"
    )
    first_entries = (
        entries.dropna(subset=_PLAYER_KEYS)
        .groupBy(*_PLAYER_KEYS)
        .agg(
            F.min("moment").alias("came_on"),
            F.expr("min_by(event_type, moment) = 'Lineup' AS started"),
        )
    )
    exits = events.where("event_type = 'Substitution'").select(*_PLAYER_KEYS, "moment")
    with_exits = (
        first_entries.join(exits, _PLAYER_KEYS, "left")
        .groupBy(*first_entries.columns)
        .agg(F.expr("min(moment) FILTER (WHERE moment > came_on) AS taken_off"))
    )
    match_ends = events.groupBy("match_id").agg(F.max("moment").alias("last_moment"))
    return lookup_join(with_exits, match_ends, ["match_id"], "inner").select(
        *first_entries.columns, F.coalesce("taken_off", "last_moment").alias("went_off")
    )


def player_minutes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's minutes per match, with goals and expected goals for and against while on the pitch."""
    return player_minutes(read_table(spark, data_dir, "raw_event_docs"))
