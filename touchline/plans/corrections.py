"""Detect and merge corrections: later deliveries of a stored fixture, which the insert-only load ignores."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.keyed import last_row_per_key, new_rows_by_key
from touchline.plans.results_load import as_raw_rows
from touchline.plans.warehouse import Warehouse
from touchline.schemas import CSV_COLUMNS, FIXTURE_DETAILS, FIXTURE_KEY
from touchline.session import materialize, scratch_scope
from touchline.sources.result_files import ROW_ARRIVAL_ORDER, scan_match_csv
from touchline.sources.tables import read_table


def _is_correction_sql(existing_col: str, incoming_col: str) -> str:
    """Return a SQL predicate for whether an incoming value corrects the existing one. Blank values are ignored."""
    return f"({incoming_col} != '' AND NOT {incoming_col} <=> {existing_col})"


def ignored_corrections(files: DataFrame, stored: DataFrame) -> DataFrame:
    """Return one row per cell where the latest delivery corrects the value that a first-write-wins load keeps."""
    details_sql = f"array({', '.join(FIXTURE_DETAILS)})"
    arrival_sql = f"struct({', '.join(ROW_ARRIVAL_ORDER)})"
    deliveries = materialize(
        scan_match_csv(files)
        .groupBy(*FIXTURE_KEY)
        .agg(
            F.expr(f"min_by({details_sql}, {arrival_sql}) AS earliest"),
            F.expr(f"max_by({details_sql}, {arrival_sql}) AS latest"),
            F.expr(f"max_by(fetch_id, {arrival_sql}) AS fetch_id"),
        )
    )
    existing_fixtures = stored.selectExpr(*FIXTURE_KEY, f"{details_sql} AS kept").join(
        deliveries, FIXTURE_KEY
    )
    new_fixtures = new_rows_by_key(
        deliveries.where("earliest != latest"), stored, FIXTURE_KEY
    )
    pairs = existing_fixtures.drop("earliest").unionByName(
        new_fixtures.withColumnRenamed("earliest", "kept")
    )
    stack_args = ", ".join(
        f"'{name}', kept[{index}], latest[{index}]"
        for index, name in enumerate(FIXTURE_DETAILS)
    )
    unpivot_sql = f"stack({len(FIXTURE_DETAILS)}, {stack_args}) AS (column_name, kept_value, delivered_value)"
    unpivoted = pairs.where("kept != latest").selectExpr(
        *FIXTURE_KEY, unpivot_sql, "fetch_id"
    )
    return unpivoted.where(_is_correction_sql("kept_value", "delivered_value"))


@scratch_scope()
def upsert_results(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Upsert each fixture's latest delivery into the raw match table and return the table with a `merge_action` column.

    Only match dates that contain a corrected row are rewritten; new fixtures are appended as in a regular load.
    Both are committed atomically, and the previous version stays readable until then. Repeating the merge
    changes no raw column.
    """
    table = warehouse.table("raw_matches")
    version = table.version()
    latest = materialize(
        as_raw_rows(
            last_row_per_key(scan_match_csv(files), FIXTURE_KEY, ROW_ARRIVAL_ORDER)
        )
    )
    stored = table.read(as_of=version).where(table.is_in(table.partitions_of(latest)))
    incoming = latest.selectExpr(
        *FIXTURE_KEY,
        *[f"{name} AS new_{name}" for name in (*FIXTURE_DETAILS, "ingested_at")],
    )
    corrections = materialize(
        stored.join(incoming, FIXTURE_KEY)
        .where(_has_changes())
        .select(incoming.columns)
        .distinct()
    )
    inserted = new_rows_by_key(latest, stored, FIXTURE_KEY).selectExpr(
        *latest.columns, "'inserted' AS merge_action"
    )
    table.revise(
        table.partitions_of(corrections),
        partial(_apply_corrections, corrections),
        inserted,
        version,
    )

    merged = table.read_with_versions(
        f"{table.schema}, merge_action string", as_of=version + 1
    )
    return merged.withColumn(
        "merge_action", F.expr(f"if(version > {version}, merge_action, 'kept')")
    ).drop("version")


def _has_changes() -> Column:
    return F.expr(
        " OR ".join(_is_correction_sql(name, f"new_{name}") for name in FIXTURE_DETAILS)
    )


def _apply_corrections(corrections: DataFrame, stored: DataFrame) -> DataFrame:
    merge_template = "if(new_{0} != '', new_{0}, {0}) AS {0}"
    return (
        stored.join(corrections, FIXTURE_KEY, "left")
        .withColumn("changed", _has_changes())
        .selectExpr(
            *[
                name if name in FIXTURE_KEY else merge_template.format(name)
                for name in CSV_COLUMNS
            ],
            "source_season",
            "if(changed, new_ingested_at, ingested_at) AS ingested_at",
            "if(changed, 'updated', 'kept') AS merge_action",
        )
    )


def ignored_corrections_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrections published by the source that the insert-only load ignores."""
    return ignored_corrections(
        read_table(spark, data_dir, "result_files"),
        read_table(spark, data_dir, "raw_matches"),
    )


def upsert_corrected_results_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrections and new fixtures into a scratch copy of the raw match table and return it."""
    return upsert_results(
        Warehouse.scratch(spark, history=data_dir),
        read_table(spark, data_dir, "result_files"),
    )
