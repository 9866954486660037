"""Incrementally load the fetched files that no earlier run has processed, and record a receipt for each.

A receipt records which run processed a file and how many rows the file inserted. It is committed atomically with
those rows, so the receipts stay accurate if a run crashes at any point.
"""

from collections.abc import Mapping
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.keyed import lookup_join, new_rows_by_key
from touchline.plans.events_load import land_whole_matches, load_match_documents
from touchline.plans.intake import split_into_commit_batches
from touchline.plans.results_load import SIMULATION_CUTOFF, land_results
from touchline.plans.warehouse import RAW_TABLES, LoadReport, Warehouse
from touchline.schemas import ARRIVAL_ORDER
from touchline.session import materialize, scratch_scope
from touchline.sources.filesystem import FileSystem
from touchline.sources.manifest import FEED_TABLES
from touchline.sources.tables import read_table

# The simulation's second run receives the files fetched before this time.
_SECOND_RUN_CUTOFF = datetime(2026, 3, 13, tzinfo=UTC)


class LoadRun:
    """Context manager for a numbered load run. It is recorded only on success, so a restart reuses its number."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._finished = f"{warehouse.root}/handled/runs"
        self._files = FileSystem(warehouse.spark, self._finished)
        self.number = len(self._files.matching(f"{self._finished}/[0-9]*")) + 1

    def __enter__(self) -> "LoadRun":
        return self

    def __exit__(self, exc_type: type | None, *_) -> None:
        if exc_type is None:
            self._files.make_folder(f"{self._finished}/{self.number}")

    @scratch_scope()
    def handle(self, feed: str, files: DataFrame) -> LoadReport:
        """Load a feed's eligible files in commit batches. Files are identified by `fetch_id`.

        Files are selected on metadata alone, and the body scan skips everything older than the first eligible file.
        """
        eligible = materialize(
            self._due(feed, files.drop("body")).select(*ARRIVAL_ORDER)
        )
        min_fetch_id, min_micros = eligible.agg(
            F.min("fetch_id"), F.unix_micros(F.min("fetched_at"))
        ).first()
        if min_fetch_id is None:
            return LoadReport(RAW_TABLES[feed], inserted=0, refused=0)
        recent = files.where(
            f"fetch_id >= {min_fetch_id} AND fetched_at >= timestamp_micros({min_micros})"
        )
        return LoadReport.total(
            self._land(feed, batch.join(eligible, "fetch_id", "left_semi"))
            for batch in split_into_commit_batches(recent)
        )

    def _due(self, feed: str, requests: DataFrame) -> DataFrame:
        """Return files without a receipt. Event files are deferred until their match is listed or has a stored event."""
        unprocessed = new_rows_by_key(
            requests, self.warehouse.handled_files(feed), ["fetch_id"]
        )
        if feed != "events":
            return unprocessed
        listed_ids = self.warehouse.handled_files("matches").select(
            F.explode("listed").alias("match_id")
        )
        loaded_ids = self.warehouse.table("raw_event_docs").read().select("match_id")
        return lookup_join(
            unprocessed,
            listed_ids.union(loaded_ids).distinct(),
            ["match_id"],
            "left_semi",
        )

    @scratch_scope()
    def _land(self, feed: str, files: DataFrame) -> LoadReport:
        if feed == "results":
            # Unless the files are materialized, Spark validates the headers before filtering to the eligible files.
            return land_results(self.warehouse, materialize(files), self.number)
        loader = load_match_documents if feed == "matches" else land_whole_matches
        return loader(self.warehouse, files, self.number)


def catch_up(
    warehouse: Warehouse, responses: Mapping[str, DataFrame]
) -> list[LoadReport]:
    """Process the new responses of each given feed in a single run.

    Failed and invalid files also count as processed: they insert nothing and are logged in `refused_files`. If
    files arrive in fetch order, the resulting raw tables match those of a single load of all the files.
    """
    with LoadRun(warehouse) as run:
        return [
            run.handle(feed, responses[feed])
            for feed in RAW_TABLES
            if feed in responses
        ]


def load_progress(
    warehouse: Warehouse, responses: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the run that processed each response (null if pending) and the number of raw rows it inserted."""
    fetched = (
        files.select(F.lit(feed).alias("feed"), "fetch_id")
        for feed, files in responses.items()
    )
    receipts = warehouse.handled_files().select(
        "feed", "fetch_id", "handled_in", "rows_inserted"
    )
    return (
        reduce(DataFrame.union, fetched)
        .join(receipts, ["feed", "fetch_id"], "left")
        .fillna({"rows_inserted": 0})
    )


def catch_up_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate four runs over a growing set of files. The first gets no match lists, and the last no new files."""
    responses = {
        feed: read_table(spark, data_dir, table) for feed, table in FEED_TABLES.items()
    }

    def filter_fetched_before(cutoff: datetime, *feeds: str) -> dict[str, DataFrame]:
        return {
            feed: responses[feed].where(F.col("fetched_at") < cutoff) for feed in feeds
        }

    warehouse = Warehouse.scratch(spark, history=data_dir)
    partial_inputs = filter_fetched_before(
        SIMULATION_CUTOFF, "results", "events"
    ), filter_fetched_before(_SECOND_RUN_CUTOFF, *responses)
    for run_input in (*partial_inputs, responses, responses):
        catch_up(Warehouse(spark, warehouse.root), run_input)
    return load_progress(warehouse, responses)
