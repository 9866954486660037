"""Typed staging tables over the raw match and event documents.

A field that is missing, null or of the wrong JSON type becomes null without affecting other fields. If an id
appears in both a column and the payload, the column takes precedence.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.json_text import with_json_fields
from touchline.functions.text import parse_iso_date
from touchline.operators.sizing import repartition_if_small
from touchline.schemas import EVENT_KEY
from touchline.sources.tables import read_table

MATCH_FIELDS = {
    "match_date": ("match_date", "string"),
    "match_week": ("match_week", "int"),
    "home_team_id": ("home_team.id", "bigint"),
    "home_team": ("home_team.name", "string"),
    "away_team_id": ("away_team.id", "bigint"),
    "away_team": ("away_team.name", "string"),
    "home_score": ("home_score", "int"),
    "away_score": ("away_score", "int"),
    "referee": ("referee.name", "string"),
}

EVENT_FIELDS = {
    "event_index": ("index", "int"),
    "period": ("period", "int"),
    "match_minute": ("minute", "int"),
    "match_second": ("second", "int"),
    "event_type": ("type.name", "string"),
    "possession": ("possession", "int"),
    "possession_team_id": ("possession_team.id", "bigint"),
    "team_id": ("team.id", "bigint"),
    "player_id": ("player.id", "bigint"),
    "player_name": ("player.name", "string"),
    "x": ("location[0]", "double"),
    "y": ("location[1]", "double"),
}

# Columns specific to certain event types, as (SQL type, JSON path per event type).
EVENT_FIELDS_BY_TYPE = {
    "end_x": (
        "double",
        {"Pass": "pass.end_location[0]", "Carry": "carry.end_location[0]"},
    ),
    "end_y": (
        "double",
        {"Pass": "pass.end_location[1]", "Carry": "carry.end_location[1]"},
    ),
    "recipient_id": ("bigint", {"Pass": "pass.recipient.id"}),
    "outcome": ("string", {"Pass": "pass.outcome.name", "Shot": "shot.outcome.name"}),
    "xg": ("double", {"Shot": "shot.xg"}),
    "key_pass_id": ("string", {"Shot": "shot.key_pass_id"}),
}


def stg_match_documents(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse each raw match document into a typed row, passing through `extra_columns`."""
    parsed = with_json_fields(documents, "match_json", MATCH_FIELDS)
    typed = parsed.withColumn("match_date", parse_iso_date(F.col("match_date")))
    return typed.select(
        "match_id", "competition_id", "season_id", *MATCH_FIELDS, *extra_columns
    )


def stg_events(documents: DataFrame) -> DataFrame:
    """Parse each raw event into a typed, flattened row."""
    return event_columns(documents, *EVENT_KEY, *EVENT_FIELDS, *EVENT_FIELDS_BY_TYPE)


def event_columns(
    documents: DataFrame, *columns: str, **extra_fields: tuple[str, str]
) -> DataFrame:
    """Select the given columns of `stg_events` or the raw table, followed by any `extra_fields`.

    Spark cannot prune the fields that the JSON reader extracts, so this is faster than selecting from `stg_events`.
    """
    fields = {
        name: field
        for name, field in EVENT_FIELDS.items()
        if name in (*columns, "event_type")
    } | extra_fields
    projection = {name: name for name in (*columns, *extra_fields)}
    for name, (sql_type, paths) in EVENT_FIELDS_BY_TYPE.items():
        if name in columns:
            fields |= {
                f"{event_type}_{name}": (path, sql_type)
                for event_type, path in paths.items()
            }
            cases = " ".join(
                f"WHEN '{event_type}' THEN {event_type}_{name}" for event_type in paths
            )
            projection[name] = f"CASE event_type {cases} END AS {name}"
    return with_json_fields(
        repartition_if_small(documents, EVENT_KEY), "event_json", fields
    ).selectExpr(*projection.values())


def may_be_of_type(event_type: str) -> Column:
    """Return a cheap prefilter on the unparsed payload that matches every event of the given type.

    A JSON string either contains the type name literally or uses escape sequences, so a payload with neither
    is of another type and need not be parsed.
    """
    return F.col("event_json").contains(event_type) | F.col("event_json").contains("\\")


def events_of_type(
    documents: DataFrame,
    event_type: str,
    *columns: str,
    **extra_fields: tuple[str, str],
) -> DataFrame:
    """Return `event_columns` for events of the given type."""
    candidates = event_columns(
        documents.where(may_be_of_type(event_type)),
        "event_type",
        *columns,
        **extra_fields,
    )
    return candidates.where(F.col("event_type") == event_type)


def stg_match_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw match documents as typed rows."""
    return stg_match_documents(read_table(spark, data_dir, "raw_match_docs"))


def stg_events_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw events as typed, flattened rows."""
    return stg_events(read_table(spark, data_dir, "raw_event_docs"))
