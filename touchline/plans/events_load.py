"""Load fetched match lists and event files into the raw document tables, preserving the full payloads."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.models.documents import event_columns, stg_match_documents
from touchline.operators.keyed import (
    first_row_per_key,
    is_one_of,
    lookup_join,
    new_rows_by_key,
)
from touchline.plans.intake import (
    pending_event_files,
    split_into_commit_batches,
    unseen_files,
)
from touchline.plans.results_load import SIMULATION_CUTOFF
from touchline.plans.warehouse import LoadReport, Warehouse, build_receipts
from touchline.schemas import ARRIVAL_ORDER, EVENT_KEY
from touchline.session import materialize, run_concurrently, scratch_scope
from touchline.sources.json_files import (
    ELEMENT_ARRIVAL_ORDER,
    distinct_events,
    listed_matches,
    refused_files,
    scan_event_json,
    scan_match_json,
    vet_event_files,
    vet_match_files,
)
from touchline.sources.manifest import loaded_match_ids
from touchline.sources.tables import read_table

COMPETITION_SEASON = ["competition_id", "season_id"]

# Each match is loaded from its first valid, non-empty event file. Without one, it stays pending.
_USABLE_FILE_CONDITION = "reason IS NULL AND size(ids) > 0"
_RAW_EVENT_COLUMNS = [*EVENT_KEY, "event_json", "fetched_at AS ingested_at"]
_MAX_FILTER_IDS = 50_000


@scratch_scope()
def load_match_documents(
    warehouse: Warehouse, match_files: DataFrame, run_no: int | None = None
) -> LoadReport:
    """Insert the first listed document of each new match. If `run_no` is given, also write the file receipts."""
    return _load_match_documents(
        warehouse, materialize(vet_match_files(match_files)), run_no
    )


@scratch_scope()
def load_events(
    warehouse: Warehouse, match_files: DataFrame, event_files: DataFrame
) -> list[LoadReport]:
    """Load the match documents, then the events of every listed match that has no stored events.

    Files for other matches are filtered out before parsing, and the rest are committed in batches. The stored
    events are the only record of progress, which is safe because each match is committed atomically.
    """
    match_lists = materialize(vet_match_files(match_files))

    def get_pending_batches() -> list[DataFrame]:
        listed_ids = listed_matches(match_lists).select("match_id")
        pending_ids = materialize(
            new_rows_by_key(
                listed_ids, warehouse.table("raw_event_docs").read(), ["match_id"]
            )
        )
        return [
            batch.join(pending_ids, "match_id", "left_semi")
            for batch in split_into_commit_batches(event_files)
        ]

    match_report, batches = run_concurrently(
        warehouse.spark,
        lambda: _load_match_documents(warehouse, match_lists),
        get_pending_batches,
    )
    return [
        match_report,
        LoadReport.total(land_whole_matches(warehouse, batch) for batch in batches),
    ]


@scratch_scope()
def load_polled_events(warehouse: Warehouse) -> list[LoadReport]:
    """Load the polled snapshots like `load_events`, without parsing files that an earlier run has processed."""
    with unseen_files(warehouse, "matches", "load") as match_files:
        match_report = load_match_documents(warehouse, match_files)
    batches = split_into_commit_batches(pending_event_files(warehouse))
    return [
        match_report,
        LoadReport.total(land_whole_matches(warehouse, batch) for batch in batches),
    ]


@scratch_scope()
def load_event_files(warehouse: Warehouse, event_files: DataFrame) -> LoadReport:
    """Load the events of every match that has no stored events, whether or not it appears in a match list."""
    files = _select_new_match_files(
        event_files, warehouse.table("raw_event_docs").read()
    )
    return LoadReport.total(
        land_whole_matches(warehouse, batch)
        for batch in split_into_commit_batches(files)
    )


@scratch_scope()
def repair_events(warehouse: Warehouse, event_files: DataFrame) -> LoadReport:
    """Backfill every fetched event that is not stored, including events of matches that are already loaded."""
    return LoadReport.total(
        _load_individual_events(warehouse, batch)
        for batch in split_into_commit_batches(event_files)
    )


def _load_match_documents(
    warehouse: Warehouse, validated: DataFrame, run_no: int | None = None
) -> LoadReport:
    documents = first_row_per_key(
        scan_match_json(validated), ["match_id"], ELEMENT_ARRIVAL_ORDER
    ).selectExpr(
        "match_id",
        *COMPETITION_SEASON,
        "match_json",
        "fetched_at AS ingested_at",
        "fetch_id",
    )
    rejected = refused_files(validated, "matches")
    receipts = build_receipts("matches", validated, run_no)
    return warehouse.land(
        "raw_match_docs", documents, ["match_id"], rejected, receipts=receipts
    )


@scratch_scope()
def land_whole_matches(
    warehouse: Warehouse, files: DataFrame, run_no: int | None = None
) -> LoadReport:
    """Insert the events of new matches in a single commit, including the file receipts if `run_no` is given.

    Deduplication across files uses only their metadata columns, so events are never shuffled.
    """
    validated = materialize(
        vet_event_files(files).withColumn("usable", F.expr(_USABLE_FILE_CONDITION))
    )
    usable = validated.where("usable")

    def extract_events(selected_files: DataFrame) -> DataFrame:
        skipped_ids = usable.select("fetch_id").join(
            selected_files, "fetch_id", "left_anti"
        )
        return distinct_events(_exclude_files(usable, skipped_ids)).selectExpr(
            *_RAW_EVENT_COLUMNS, "fetch_id"
        )

    earliest_files = first_row_per_key(
        usable.select("match_id", *ARRIVAL_ORDER), ["match_id"], ARRIVAL_ORDER
    )
    rejected = refused_files(validated, "events")
    receipts = build_receipts("events", validated, run_no)
    return warehouse.land(
        "raw_event_docs",
        earliest_files,
        ["match_id"],
        rejected,
        extract_events,
        receipts,
    )


@scratch_scope()
def _load_individual_events(warehouse: Warehouse, files: DataFrame) -> LoadReport:
    validated = materialize(vet_event_files(files))
    events = first_row_per_key(
        scan_event_json(validated), EVENT_KEY, ELEMENT_ARRIVAL_ORDER
    ).selectExpr(*_RAW_EVENT_COLUMNS)
    return warehouse.land(
        "raw_event_docs", events, EVENT_KEY, refused_files(validated, "events")
    )


def _select_new_match_files(
    event_files: DataFrame, stored_events: DataFrame
) -> DataFrame:
    """Return the files of new matches. The ids are materialized first so a small set avoids shuffling file bodies."""
    new_ids = new_rows_by_key(
        event_files.select("match_id").distinct(), stored_events, ["match_id"]
    )
    return event_files.join(materialize(new_ids), "match_id", "left_semi")


def _exclude_files(files: DataFrame, ids: DataFrame) -> DataFrame:
    """Exclude files by `fetch_id`, using a filter for a small id set (the usual case) and an anti join otherwise."""
    id_rows = ids.limit(_MAX_FILTER_IDS + 1).collect()
    if len(id_rows) > _MAX_FILTER_IDS:
        return files.join(ids, "fetch_id", "left_anti")
    return files.where(~is_one_of("fetch_id", [fetch_id for (fetch_id,) in id_rows]))


def event_load_summary(
    match_files: DataFrame, event_files: DataFrame, stored_events: DataFrame
) -> DataFrame:
    """Return a dry-run summary of `load_events` for each requested competition and season."""
    validated = vet_event_files(_select_new_match_files(event_files, stored_events))
    usable = validated.where(_USABLE_FILE_CONDITION).withColumn(
        "events", F.expr("size(array_distinct(ids))")
    )
    earliest_files = first_row_per_key(usable, ["match_id"], ARRIVAL_ORDER)
    match_statuses = (
        loaded_match_ids(stored_events)
        .selectExpr("match_id", "true AS loaded", "cast(NULL AS int) AS events")
        .union(earliest_files.selectExpr("match_id", "false", "events"))
    )
    listings = vet_match_files(match_files).selectExpr(
        *COMPETITION_SEASON, "explode_outer(if(reason IS NULL, ids, NULL)) AS match_id"
    )
    return (
        lookup_join(listings.distinct(), match_statuses, ["match_id"])
        .groupBy(*COMPETITION_SEASON)
        .agg(
            F.expr("count(match_id) AS matches_listed"),
            F.expr("count_if(loaded) AS already_loaded"),
            F.expr("count(match_id) - count_if(loaded) AS new_matches"),
            F.expr("coalesce(sum(events), 0) AS events_inserted"),
            F.expr("count(match_id) - count(loaded) AS still_pending"),
        )
    )


def ingest_match_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fetched match lists into a scratch copy of the raw table and return the stored matches."""
    warehouse = Warehouse.scratch(spark, history=data_dir)
    load_match_documents(warehouse, read_table(spark, data_dir, "match_files"))
    return stg_match_documents(
        warehouse.table("raw_match_docs").read(), "ingested_at"
    ).select(
        "match_id",
        *COMPETITION_SEASON,
        "home_team",
        "home_score",
        "away_score",
        "ingested_at",
    )


def ingest_match_events_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full JSON load on a scratch copy of the raw tables and return the stored events."""
    warehouse = Warehouse.scratch(spark, history=data_dir)
    load_events(
        warehouse,
        read_table(spark, data_dir, "match_files"),
        read_table(spark, data_dir, "event_files"),
    )
    stored = warehouse.table("raw_event_docs").read()
    return event_columns(
        stored, *EVENT_KEY, "event_index", "period", "event_type", "ingested_at"
    )


def event_load_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listed, loaded, new and pending matches and the events to insert, per competition and season."""
    table_names = ("match_files", "event_files", "raw_event_docs")
    return event_load_summary(
        *[read_table(spark, data_dir, name) for name in table_names]
    )


def repair_event_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's event count before and after repairing a scratch copy of the raw table."""
    warehouse = Warehouse.scratch(spark, history=data_dir)
    repair_events(warehouse, read_table(spark, data_dir, "event_files"))
    return (
        warehouse.table("raw_event_docs")
        .read_with_versions()
        .groupBy("match_id")
        .agg(
            F.expr("count_if(version = 0) AS events_before"),
            F.expr("count_if(version > 0) AS events_added"),
            F.expr("count(*) AS events_after"),
        )
    )


def resume_events_load_query(
    spark: SparkSession, data_dir: str, stop: datetime = SIMULATION_CUTOFF
) -> DataFrame:
    """Simulate an interrupted event load and its restart, and report which attempt loaded each match."""
    match_files, event_files = (
        read_table(spark, data_dir, name) for name in ("match_files", "event_files")
    )
    root = Warehouse.scratch(spark, history=data_dir).root
    attempt = F.lit(0)
    for attempt_files in (event_files.where(F.col("fetched_at") < stop), event_files):
        warehouse = Warehouse(spark, root)
        attempt += (
            F.col("version") > warehouse.table("raw_event_docs").version()
        ).cast("int")
        load_events(warehouse, match_files, attempt_files)
    stored = warehouse.table("raw_event_docs").read_with_versions()
    loaded = stored.groupBy("match_id").agg(
        F.min(attempt).alias("loaded_in"), F.count("*").alias("events_stored")
    )
    listed_ids = (
        listed_matches(vet_match_files(match_files)).select("match_id").distinct()
    )
    return listed_ids.join(loaded, "match_id", "left").fillna({"events_stored": 0})
