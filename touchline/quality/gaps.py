"""Detect data that needs refetching: source files that keep failing and matches with incomplete events."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.models.documents import event_columns
from touchline.operators.keyed import lookup_join
from touchline.session import materialize
from touchline.sources.json_files import vet_event_files, vet_match_files
from touchline.sources.manifest import FEED_TABLES, source_path
from touchline.sources.result_files import validate_result_files
from touchline.sources.tables import read_table

PERIODS_PER_MATCH = 2


def failing_sources(
    result_files: DataFrame, match_files: DataFrame, event_files: DataFrame
) -> DataFrame:
    """Return the source paths whose latest response failed validation.

    Each row has the latest failure reason, the number of consecutive failures and the time they began.
    Loads skip invalid responses and continue, so a broken path would go unnoticed without this report.
    """
    validated = {
        "results": validate_result_files(result_files),
        "matches": vet_match_files(match_files),
        "events": vet_event_files(event_files),
    }
    arrival = F.expr("struct(fetched_at, fetch_id) AS arrival")
    feed_responses = [
        files.select(F.lit(feed).alias("feed"), source_path(feed), arrival, "reason")
        for feed, files in validated.items()
    ]
    responses = materialize(reduce(DataFrame.union, feed_responses))
    last_success = (
        responses.where("reason IS NULL")
        .groupBy("path")
        .agg(F.max("arrival").alias("last_usable"))
    )
    return (
        lookup_join(responses.where("reason IS NOT NULL"), last_success, ["path"])
        .where("last_usable IS NULL OR arrival > last_usable")
        .groupBy("feed", "path")
        .agg(
            F.max_by("reason", "arrival").alias("reason"),
            F.count("*").alias("failures_in_a_row"),
            F.min("arrival.fetched_at").alias("failing_since"),
            F.max("last_usable.fetched_at").alias("last_usable_at"),
        )
    )


def incomplete_matches(event_documents: DataFrame) -> DataFrame:
    """Find loaded matches that are missing a 'Half End' event or have gaps in their event sequence.

    A regular load skips matches that are already loaded, so these need a refetch and a repair load.
    Event indexes are 1-based and may repeat, so only a maximum index above the event count proves a gap.
    """
    events = event_columns(
        event_documents,
        "match_id",
        "event_type",
        "period",
        "match_minute",
        "event_index",
    )
    is_half_end = "event_type = 'Half End' AND period = {}"
    halves_ended = " + ".join(
        f"int(count_if({is_half_end.format(i + 1)}) > 0)"
        for i in range(PERIODS_PER_MATCH)
    )
    matches = events.groupBy("match_id").agg(
        F.expr("count(*) AS event_count"),
        F.expr("max(match_minute) AS last_minute"),
        F.expr(f"{halves_ended} AS halves_ended"),
        F.expr("greatest(max(event_index) - count(*), 0) AS events_missing"),
    )
    return matches.where(
        f"halves_ended < {PERIODS_PER_MATCH} OR events_missing > 0"
    ).select("*", source_path("events"))


def failing_sources_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source files whose latest fetches failed or returned invalid content."""
    return failing_sources(
        *[read_table(spark, data_dir, table) for table in FEED_TABLES.values()]
    )


def incomplete_matches_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loaded matches whose events are incomplete and should be refetched."""
    return incomplete_matches(read_table(spark, data_dir, "raw_event_docs"))
