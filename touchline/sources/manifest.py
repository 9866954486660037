"""Build the manifest of files that the next poll must request."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from touchline.operators.keyed import first_row_per_key, new_rows_by_key
from touchline.schemas import ARRIVAL_ORDER
from touchline.sources.json_files import listed_matches, vet_match_files
from touchline.sources.tables import read_table

LIST_TABLES = ("division_list", "season_list", "competition_list")

# Per feed: the response table, the source path template, and the columns substituted into that template.
FEED_TABLES = {
    "results": "result_files",
    "matches": "match_files",
    "events": "event_files",
}
FEED_PATHS = {
    "results": ("%s/%s.csv", "season", "division"),
    "matches": ("matches/%d/%d.json", "competition_id", "season_id"),
    "events": ("events/%d.json", "match_id"),
}

PARAMETERS = {
    "division": "string",
    "season": "string",
    "competition_id": "bigint",
    "season_id": "bigint",
    "match_id": "bigint",
}

_MAX_INLINE_SEASONS = 1000


def source_path(feed: str) -> Column:
    return F.format_string(*FEED_PATHS[feed]).alias("path")


def build_requests(feed: str, parameters: DataFrame, *order_columns: str) -> DataFrame:
    """Build manifest rows from one feed's parameters. Parameters that the feed does not use are null.

    `list_order` holds the values of `order_columns`, which define the logical order of the requests.
    """
    path_columns = FEED_PATHS[feed][1:]
    return parameters.select(
        F.lit(feed).alias("feed"),
        source_path(feed),
        *[
            (
                name
                if name in path_columns
                else F.expr(f"cast(NULL AS {data_type}) AS {name}")
            )
            for name, data_type in PARAMETERS.items()
        ],
        F.array(*order_columns).cast("array<bigint>").alias("list_order"),
    )


def configured_requests(
    divisions: DataFrame, seasons: DataFrame, competitions: DataFrame
) -> DataFrame:
    """Build requests for a result file per division and season, and a match list per configured competition.

    Requests follow list order, by division and then season. A duplicate entry keeps its first position.
    """
    divisions = divisions.groupBy("division").agg(
        F.min("entry_id").alias("division_entry")
    )
    seasons = seasons.groupBy("season").agg(F.min("entry_id").alias("season_entry"))
    competition_seasons = competitions.groupBy("competition_id", "season_id").agg(
        F.min("entry_id").alias("entry")
    )
    result_requests = build_requests(
        "results",
        _cross_join_seasons(divisions, seasons),
        "division_entry",
        "season_entry",
    )
    return result_requests.unionByName(
        build_requests("matches", competition_seasons, "entry")
    )


def _cross_join_seasons(divisions: DataFrame, seasons: DataFrame) -> DataFrame:
    """Cross join without shuffling the divisions, inlining the seasons as a literal if their row count is small."""
    season_rows = (
        seasons.select(F.to_json(F.struct("*")))
        .limit(_MAX_INLINE_SEASONS + 1)
        .collect()
    )
    if len(season_rows) > _MAX_INLINE_SEASONS:
        return divisions.crossJoin(seasons)
    seasons_array = F.from_json(
        F.lit(f"[{','.join(season_json for (season_json,) in season_rows)}]"),
        ArrayType(seasons.schema),
    )
    return divisions.select("*", F.inline(seasons_array))


def event_requests(match_documents: DataFrame, event_documents: DataFrame) -> DataFrame:
    """Build an event file request for every stored match that has no stored events."""
    return build_requests(
        "events", new_rows_by_key(match_documents, event_documents, ["match_id"])
    )


def loaded_match_ids(event_documents: DataFrame) -> DataFrame:
    """Return the ids of loaded matches. One event is sufficient, since a match's events are stored together."""
    return event_documents.select("match_id").distinct()


def pending_matches(
    validated_files: DataFrame, event_documents: DataFrame
) -> DataFrame:
    """Return the earliest match list entry for each match that has no stored events."""
    earliest_entries = first_row_per_key(
        listed_matches(validated_files), ["match_id"], ARRIVAL_ORDER
    )
    return new_rows_by_key(earliest_entries, event_documents, ["match_id"]).select(
        "match_id",
        "competition_id",
        "season_id",
        F.col("fetched_at").alias("first_listed_at"),
        source_path("events"),
    )


def source_manifest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every file that the next poll must request."""
    config_tables = [read_table(spark, data_dir, name) for name in LIST_TABLES]
    raw_tables = [
        read_table(spark, data_dir, name)
        for name in ("raw_match_docs", "raw_event_docs")
    ]
    return (
        configured_requests(*config_tables)
        .unionByName(event_requests(*raw_tables))
        .drop("list_order")
    )


def pending_matches_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed matches whose events still need to be fetched."""
    validated_files = vet_match_files(read_table(spark, data_dir, "match_files"))
    return pending_matches(
        validated_files, read_table(spark, data_dir, "raw_event_docs")
    )
