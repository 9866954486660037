"""Read fetched result files: CSV text whose header differs from file to file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.csv_text import (
    csv_cells,
    csv_records,
    first_csv_record,
    strip_byte_order_mark,
)
from touchline.operators.sizing import repartition_if_small
from touchline.schemas import ARRIVAL_ORDER, CSV_COLUMNS, KEPT_HEADERS
from touchline.sources.tables import read_table

ROW_ARRIVAL_ORDER = [*ARRIVAL_ORDER, "row_no"]

KEPT_HEADERS_SQL = "array({})".format(", ".join(f"'{name}'" for name in KEPT_HEADERS))


def was_fetched() -> Column:
    """Return whether the fetch succeeded. A failed response may still have a body, such as an error page."""
    return F.expr("http_status <=> 200 AND body IS NOT NULL")


def validate_result_files(files: DataFrame) -> DataFrame:
    """Add a rejection `reason`, null for valid files. The header check catches error pages with status 200."""
    missing_div_header = ~F.array_contains(
        csv_cells(first_csv_record(strip_byte_order_mark(F.col("body")))), "Div"
    )
    return files.withColumn(
        "reason",
        F.when(~was_fetched(), "fetch_failed").when(
            missing_div_header, "no_div_header"
        ),
    )


def scan_match_csv(files: DataFrame) -> DataFrame:
    """Parse each CSV record that has a division into the 24 selected string columns plus lineage columns.

    Columns are resolved by exact name against each file's header; the last occurrence of a duplicate is used.
    Missing columns and cells default to ''. Values are not trimmed or cast. `row_no` numbers each file's
    retained records from 1; it is derived from their position in the file, so it needs no shuffle.
    """
    fetched = repartition_if_small(files.where(was_fetched()), ["fetch_id"])
    records = fetched.withColumn(
        "records", csv_records(strip_byte_order_mark(F.col("body")))
    )
    last_position = (
        "cast(size(header) - nullif(array_position(reverse(header), name), 0) AS int)"
    )
    indexed = (
        records.withColumn("header", csv_cells(F.get("records", 0)))
        .withColumn(
            "positions",
            F.expr(f"transform({KEPT_HEADERS_SQL}, name -> {last_position})"),
        )
        .withColumn("width", F.expr("array_max(positions) + 1"))
    )
    cells = F.transform(
        F.expr("slice(records, 2, size(records))"),
        lambda record: csv_cells(record, F.col("width")),
    )
    valid = F.filter(cells, lambda row: F.get(row, F.expr("positions[0]")) != "")
    rows = indexed.select(
        "fetch_id",
        "season",
        "fetched_at",
        "positions",
        F.posexplode(valid).alias("index", "cells"),
    )
    return rows.selectExpr(
        "fetch_id",
        "index + 1 AS row_no",
        *[
            f"coalesce(get(cells, positions[{index}]), '') AS {name}"
            for index, name in enumerate(CSV_COLUMNS)
        ],
        "season AS source_season",
        "fetched_at",
    )


def scan_match_csv_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all fetched result files, with CSV values as strings."""
    return scan_match_csv(read_table(spark, data_dir, "result_files"))
