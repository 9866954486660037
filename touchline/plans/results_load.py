"""Load fetched result files into the raw match table, deduplicating by fixture (first write wins)."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.keyed import first_row_per_key, new_rows_by_key
from touchline.operators.ordered import with_running_total
from touchline.plans.intake import split_into_commit_batches
from touchline.plans.warehouse import LoadReport, Warehouse, build_receipts
from touchline.schemas import ARRIVAL_ORDER, CSV_COLUMNS, FIXTURE_KEY
from touchline.session import materialize, scratch_scope
from touchline.sources.result_files import (
    ROW_ARRIVAL_ORDER,
    scan_match_csv,
    validate_result_files,
)
from touchline.sources.tables import read_table

# In the recovery simulations, the first attempt loads only the files fetched before this time.
SIMULATION_CUTOFF = datetime(2026, 3, 10, tzinfo=UTC)


def as_raw_rows(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Project scanned records onto the raw table schema, using each file's fetch time as `ingested_at`."""
    return records.selectExpr(
        *CSV_COLUMNS, "source_season", "fetched_at AS ingested_at", *extra_columns
    )


def rejected_result_files(files: DataFrame) -> DataFrame:
    """Return the responses without a valid result file, as rows of the `refused_files` log."""
    rejected = validate_result_files(files).where("reason IS NOT NULL")
    return rejected.selectExpr(
        "'results' AS feed",
        "fetch_id",
        "reason",
        "cast(NULL AS int) AS bad_elements",
        "cast(NULL AS int) AS first_bad_position",
    )


@scratch_scope()
def load_results(warehouse: Warehouse, files: DataFrame) -> LoadReport:
    """Insert the first delivered row of every fixture that is not stored yet.

    Stored rows are never updated, so corrections are ignored and the load is idempotent.
    The files are committed in atomic batches, so an interrupted load can simply be rerun.
    """
    return LoadReport.total(
        land_results(warehouse, batch) for batch in split_into_commit_batches(files)
    )


@scratch_scope()
def land_results(
    warehouse: Warehouse, files: DataFrame, run_no: int | None = None
) -> LoadReport:
    """Insert the files' new fixtures in a single commit, including the file receipts if `run_no` is given."""
    rows = as_raw_rows(
        first_row_per_key(scan_match_csv(files), FIXTURE_KEY, ROW_ARRIVAL_ORDER),
        "fetch_id",
    )
    receipts = build_receipts("results", validate_result_files(files), run_no)
    return warehouse.land(
        "raw_matches",
        rows,
        FIXTURE_KEY,
        rejected_result_files(files),
        receipts=receipts,
    )


def load_summary(files: DataFrame, stored: DataFrame) -> DataFrame:
    """Return a dry-run summary per response: rows fetched, rows inserted and the running total of inserts."""
    fetched = materialize(scan_match_csv(files).select(*FIXTURE_KEY, *ARRIVAL_ORDER))
    inserted = new_rows_by_key(
        first_row_per_key(fetched, FIXTURE_KEY, ARRIVAL_ORDER), stored, FIXTURE_KEY
    )
    flagged = fetched.selectExpr("fetch_id", "false AS new").union(
        inserted.selectExpr("fetch_id", "true")
    )
    counts = flagged.groupBy("fetch_id").agg(
        F.expr("count_if(NOT new) AS rows_fetched"),
        F.expr("count_if(new) AS rows_inserted"),
    )
    per_file = (
        files.select("fetch_id", "division", "season", "fetched_at")
        .join(counts, "fetch_id", "left")
        .fillna(0)
    )
    return with_running_total(
        per_file, ARRIVAL_ORDER, "rows_inserted", "inserted_so_far"
    ).drop("fetched_at")


def ingest_match_results_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fetched result files into a scratch copy of the raw match table and return it."""
    warehouse = Warehouse.scratch(spark, history=data_dir)
    load_results(warehouse, read_table(spark, data_dir, "result_files"))
    return warehouse.table("raw_matches").read()


def load_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows fetched and the rows a load would insert per result file, with a running total of inserts."""
    return load_summary(
        read_table(spark, data_dir, "result_files"),
        read_table(spark, data_dir, "raw_matches"),
    )


def resume_results_load_query(
    spark: SparkSession, data_dir: str, stop: datetime = SIMULATION_CUTOFF
) -> DataFrame:
    """Simulate an interrupted load that is restarted twice, and return one row of counts per attempt."""
    files = read_table(spark, data_dir, "result_files")
    root = Warehouse.scratch(spark, history=data_dir).root
    versions = [0]
    for attempt_files in (files.where(F.col("fetched_at") < stop), files, files):
        warehouse = Warehouse(spark, root)
        load_results(warehouse, attempt_files)
        versions.append(warehouse.table("raw_matches").version())
    attempts = range(1, len(versions))
    fixtures = (
        warehouse.table("raw_matches")
        .read_with_versions()
        .groupBy(*FIXTURE_KEY)
        .agg(
            *[
                F.expr(f"count_if(version <= {version}) AS after_{attempt}")
                for attempt, version in enumerate(versions)
            ]
        )
    )
    key_not_null_sql = f"concat({', '.join(FIXTURE_KEY)}) IS NOT NULL"
    counts = [
        F.struct(
            F.lit(attempt).alias("attempt"),
            F.expr(f"coalesce(sum(after_{attempt} - after_{attempt - 1}), 0)").alias(
                "rows_inserted"
            ),
            F.expr(f"coalesce(sum(after_{attempt}), 0)").alias("rows_stored"),
            F.expr(f"count_if(after_{attempt} > 0 AND {key_not_null_sql})").alias(
                "fixture_keys"
            ),
        )
        for attempt in attempts
    ]
    return fixtures.agg(F.array(*counts).alias("attempts")).select(F.inline("attempts"))
