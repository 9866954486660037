"""Warehouse storage: a root directory containing the raw tables, published marts and job logs."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.models.staging import stg_matches
from touchline.schemas import MART_SCHEMAS, PARTITION_COLUMNS, REQUIRED_COLUMNS, SCHEMAS
from touchline.session import configure, run_concurrently, scratch_folder
from touchline.sources.fetch import SNAPSHOT_SCHEMA
from touchline.sources.filesystem import FileSystem
from touchline.sources.store import FULL, Table, Transform, Versions
from touchline.sources.tables import table_path

log = logging.getLogger(__name__)

# Schemas of the job-managed tables other than the raw layer and the four marts of the results feed.
OTHER_SCHEMAS = {
    "landing": SNAPSHOT_SCHEMA,
    "xg_differential": (
        "match_id bigint, venue string, match_date date, team_id bigint, opponent_id bigint, shots bigint, "
        "xg_for double, xg_against double, xg_diff double, goal_diff int"
    ),
    "refused_files": "feed string, fetch_id bigint, reason string, bad_elements int, first_bad_position int",
    "quality_reports": (
        "run_no int, model string, column_name string, check_name string, failures bigint, status string"
    ),
    "refresh_runs": (
        "run_no int, checked_at timestamp, rows_inserted bigint, freshness string, unreadable_cells bigint, "
        "failed_checks bigint, outcome string, published_matches bigint, published_teams bigint"
    ),
}

RAW_TABLES = {
    "results": "raw_matches",
    "matches": "raw_match_docs",
    "events": "raw_event_docs",
}
_RECEIPT_SCHEMA = "feed string, fetch_id bigint, handled_in int, reason string, listed array<bigint>, rows_inserted bigint"


def build_receipts(
    feed: str, validated_files: DataFrame, run_no: int | None
) -> DataFrame | None:
    """Build one load receipt per file, or return None if there is no run number.

    A receipt records the rejection reason, if any, and the match IDs (`listed`) of a valid match list.
    """
    if run_no is None:
        return None
    match_ids_expr = (
        "if(reason IS NULL, ids, NULL)"
        if feed == "matches"
        else "cast(NULL AS array<bigint>)"
    )
    exprs = (
        f"'{feed}' AS feed",
        "fetch_id",
        f"{run_no} AS handled_in",
        "reason",
        f"{match_ids_expr} AS listed",
    )
    return validated_files.selectExpr(*exprs)


def _with_rows_inserted(receipts: DataFrame, inserted: DataFrame) -> DataFrame:
    counts = inserted.groupBy("fetch_id").agg(F.count("*").alias("rows_inserted"))
    return receipts.join(counts, "fetch_id", "left").fillna({"rows_inserted": 0})


@dataclass(frozen=True)
class LoadReport:
    """Load metrics: the number of rows inserted into a raw table and of files added to `refused_files`."""

    table: str
    inserted: int
    refused: int

    @classmethod
    def total(cls, reports: Iterable["LoadReport"]) -> "LoadReport":
        reports = list(reports)
        return cls(
            reports[0].table,
            sum(r.inserted for r in reports),
            sum(r.refused for r in reports),
        )

    def __str__(self) -> str:
        return f"{self.table}: {self.inserted} rows inserted, {self.refused} files newly refused"


@dataclass(frozen=True)
class Release:
    """A staged or published build of the four marts."""

    spark: SparkSession = field(repr=False)
    folder: str

    def path(self, mart: str) -> str:
        return f"{self.folder}/{mart}"

    def read(self, mart: str) -> DataFrame:
        return self.spark.read.schema(MART_SCHEMAS[mart]).parquet(self.path(mart))

    def read_all(self) -> dict[str, DataFrame]:
        return {mart: self.read(mart) for mart in MART_SCHEMAS}


class Warehouse:
    """A warehouse stored under `root`. All state is persisted there, so a later process can resume from it.

    `history` is a data directory whose raw tables, where present, seed the warehouse. It is set when the
    warehouse is created and persisted for later runs.
    If `database` is set, the published marts are kept registered under that name in the session catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        history: str | None = None,
        database: str | None = None,
    ):
        self.spark = configure(spark)
        self.root = str(root).rstrip("/")
        self.database = database
        self.releases = Versions(spark, f"{self.root}/marts")
        self.history = self._remember_history(history)

    def _remember_history(self, history: str | None) -> str | None:
        """Return the history path the warehouse was created with, persisting `history` on first use."""
        fs = self.releases.files
        metadata_path = f"{self.root}/history.txt"
        stored_history = (
            fs.read_note(metadata_path) if fs.exists(metadata_path) else None
        )
        if history is not None:
            history_fs = FileSystem(self.spark, str(history))
            history = history_fs.qualified(str(history))
            if not history_fs.exists(history):
                raise FileNotFoundError(history)
        if history in (None, stored_history):
            return stored_history
        if stored_history or fs.matching(f"{self.root}/raw_*/[0-9]*"):
            raise ValueError(
                f"{self.root} was started without the history {history}, whose rows it may repeat."
            )
        fs.write_note(metadata_path, history)
        return history

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        history: str | None = None,
        database: str | None = None,
    ) -> "Warehouse":
        """Create a temporary warehouse, scoped to the application's lifetime, for dry runs."""
        return cls(spark, scratch_folder(spark, "warehouse"), history, database)

    def table(self, name: str) -> Table:
        """Return the named raw or `OTHER_SCHEMAS` table, creating it if it does not exist."""
        history = (
            table_path(self.history, name) if self.history and name in SCHEMAS else None
        )
        if history and not FileSystem(self.spark, history).exists(history):
            history = None
        schema = (SCHEMAS | OTHER_SCHEMAS)[name]
        required = REQUIRED_COLUMNS.get(name, ())
        return Table(
            self.spark,
            f"{self.root}/{name}",
            schema,
            required,
            history,
            PARTITION_COLUMNS.get(name),
        )

    def handled_files(self, *feeds: str) -> DataFrame:
        """Return the receipts of files processed by numbered runs, for the given feeds (default: all)."""
        tables = (self.table(RAW_TABLES[feed]) for feed in feeds or RAW_TABLES)
        return reduce(
            DataFrame.union, (table.read_receipts(_RECEIPT_SCHEMA) for table in tables)
        )

    def land(
        self,
        name: str,
        df: DataFrame,
        keys: list[str],
        rejected_files: DataFrame,
        expand: Transform | None = None,
        receipts: DataFrame | None = None,
    ) -> LoadReport:
        """Atomically insert rows with new keys into a raw table, and log the rejected files.

        `receipts` are committed together with the rows, each with the inserted row count for its `fetch_id`.
        """

        def insert_rows(receipts_fn: Transform | None = None) -> int:
            return (
                self.table(name).insert_missing(df, keys, expand, receipts_fn).count()
            )

        def log_rejected_files() -> int:
            return (
                self.table("refused_files")
                .insert_missing(rejected_files, ["feed", "fetch_id"])
                .count()
            )

        if receipts is None:
            inserted_count, rejected_count = run_concurrently(
                self.spark, insert_rows, log_rejected_files
            )
        else:
            # A file with a receipt is never reprocessed, so log rejections before committing the receipts.
            rejected_count = log_rejected_files()
            inserted_count = insert_rows(partial(_with_rows_inserted, receipts))
        report = LoadReport(name, inserted_count, rejected_count)
        log.log(logging.WARNING if report.refused else logging.INFO, "%s", report)
        return report

    def published(self) -> Release | None:
        """Return the currently published release, or None if nothing has been published."""
        folders = self.releases.current()
        return Release(self.spark, folders[-1]) if folders else None

    def new_candidate(self) -> Release:
        """Stage an empty release that is not visible to readers."""
        return Release(self.spark, self.releases.stage(FULL))

    def publish(self, candidate: Release, base_version: int) -> Release:
        """Atomically replace all four marts, provided `base_version` is still the latest release."""
        release = Release(
            self.spark, self.releases.commit(candidate.folder, base_version + 1)
        )
        if self.database:
            self.register_marts()
        return release

    def register_views(self, *tables: str) -> None:
        """Register `raw_matches`, `stg_matches` and any additional tables as temporary views."""
        for name in {"raw_matches", *tables}:
            self.table(name).read().createOrReplaceTempView(name)
        stg_matches(self.spark.table("raw_matches")).createOrReplaceTempView(
            "stg_matches"
        )

    def register_marts(self) -> None:
        """Point the catalog tables `<database>.<mart>` at the published release, creating them if absent."""

        def execute_ddl(statement: str, name: str, location: str) -> None:
            self.spark.sql(
                statement,
                {"name": name, "location": self.releases.files.qualified(location)},
            )

        execute_ddl(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
            self.database,
            f"{self.root}/other",
        )
        release = self.published()
        if release is None:
            return
        for mart, schema in MART_SCHEMAS.items():
            name = f"{self.database}.{mart}"
            if self.spark.catalog.tableExists(name):
                statement = "ALTER TABLE IDENTIFIER(:name) SET LOCATION :location"
            else:
                statement = f"CREATE TABLE IDENTIFIER(:name) ({schema}) USING parquet LOCATION :location"
            execute_ddl(statement, name, release.path(mart))
