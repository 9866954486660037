"""Schema drift and change detection for the feeds: CSV headers, revised fixtures and payload fields."""

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.csv_text import csv_cells, strip_byte_order_mark
from touchline.functions.json_text import document_field, with_document
from touchline.operators.keyed import first_row_per_key, lookup_join
from touchline.operators.ordered import with_lookback
from touchline.operators.sizing import repartition_if_small
from touchline.schemas import ARRIVAL_ORDER, EVENT_KEY, FIXTURE_DETAILS, FIXTURE_KEY
from touchline.session import materialize
from touchline.sources.result_files import KEPT_HEADERS_SQL, scan_match_csv, was_fetched
from touchline.sources.tables import read_table

_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}
_SCHEMA_TOKEN_PATTERN = re.compile(r"(?:(?:`((?:[^`]|``)*)`|(\w+)): )?([A-Z]+)(<?)|(>)")


def csv_header_drift(files: DataFrame) -> DataFrame:
    """Summarize each distinct CSV header: first and last seen, missing expected columns and extra column count."""
    first_line = F.regexp_replace(
        strip_byte_order_mark(F.substring_index("body", "\n", 1)), r"\r\z", ""
    )
    headers = (
        files.where(was_fetched())
        .groupBy(first_line.alias("header"))
        .agg(
            F.count("*").alias("files"),
            *_first_last_seen_columns("fetched_at", "fetched_at"),
        )
    )
    return headers.withColumn("names", csv_cells(F.col("header"))).selectExpr(
        *headers.columns,
        f"array_join(array_except({KEPT_HEADERS_SQL}, names), ',') AS missing_columns",
        f"size(array_except(array_remove(names, ''), {KEPT_HEADERS_SQL})) AS extra_columns",
    )


def snapshot_changes(files: DataFrame) -> DataFrame:
    """Return the fixtures added, changed or withdrawn between consecutive fetches of the same file.

    Responses with no records are skipped, so an error page does not mark fixtures as withdrawn.
    """
    # Compare a SHA-256 digest to avoid shuffling the twenty detail columns.
    digest = f"unhex(sha2(to_json(array({', '.join(FIXTURE_DETAILS)})), 256)) AS digest"
    records = materialize(
        scan_match_csv(files).selectExpr("fetch_id", "row_no", *FIXTURE_KEY, digest)
    )
    snapshots = files.join(
        records.where("row_no = 1"), "fetch_id", "left_semi"
    ).selectExpr("to_json(array(division, season)) AS request", *ARRIVAL_ORDER)
    pairs = with_lookback(
        snapshots,
        "request",
        ARRIVAL_ORDER,
        1,
        lambda window: {"previous_fetch_id": F.lag("fetch_id").over(window)},
    ).where("previous_fetch_id IS NOT NULL")
    # Each snapshot is compared up to twice: with the previous snapshot and with the next one.
    pair_files = pairs.selectExpr(
        "fetch_id",
        "previous_fetch_id",
        "explode(array(fetch_id, previous_fetch_id)) AS file",
    )
    fixtures = first_row_per_key(
        records.withColumnRenamed("fetch_id", "file"),
        ["file", *FIXTURE_KEY],
        ["row_no"],
    )
    comparison_key = ["fetch_id", "previous_fetch_id", *FIXTURE_KEY]
    versions = (
        lookup_join(fixtures, pair_files, ["file"], "inner")
        .groupBy(*comparison_key)
        .agg(
            F.expr("max(digest) FILTER (WHERE file = previous_fetch_id) AS earlier"),
            F.expr("max(digest) FILTER (WHERE file = fetch_id) AS later"),
        )
    )
    change_type = "CASE WHEN earlier IS NULL THEN 'added' WHEN later IS NULL THEN 'withdrawn' ELSE 'changed' END"
    return versions.where("NOT earlier <=> later").selectExpr(
        *comparison_key, f"{change_type} AS change_type"
    )


def event_payload_profile(event_documents: DataFrame) -> DataFrame:
    """Profile payload fields per event type, including nested object fields, with their JSON type and frequency.

    Payloads are first aggregated by inferred schema, so schemas are parsed once per group rather than per event.
    """
    event_type = document_field("type.name", "string").alias("event_type")
    schema_counts = (
        with_document(repartition_if_small(event_documents, EVENT_KEY), "event_json")
        .groupBy(event_type, F.schema_of_variant("document").alias("shape"))
        .agg(
            F.count("*").alias("event_count"),
            *_first_last_seen_columns("ingested_at", "ingested_at"),
        )
    )

    @F.pandas_udf("array<array<string>>")
    def extract_fields(shape: pd.Series) -> pd.Series:
        return shape.fillna("").map(_parse_schema_fields)

    return (
        schema_counts.withColumn("field", F.explode(extract_fields("shape")))
        .groupBy(
            "event_type",
            F.expr("field[0] AS field_path"),
            F.expr("field[1] AS json_type"),
        )
        .agg(
            F.sum("event_count").alias("event_count"),
            *_first_last_seen_columns("first_seen", "last_seen"),
        )
    )


def _first_last_seen_columns(first_seen_col: str, last_seen_col: str) -> list[Column]:
    return [
        F.min(first_seen_col).alias("first_seen"),
        F.max(last_seen_col).alias("last_seen"),
    ]


def _parse_schema_fields(shape: str) -> list[tuple[str, str]]:
    """Parse a schema like `OBJECT<a: OBJECT<b: STRING>>` into distinct (dotted path, JSON type) pairs.

    Fields nested inside arrays are skipped.
    """
    fields = set()
    # Stack of dot-terminated path prefixes, one per open bracket; None at any depth inside an array.
    prefixes = ["" if shape.startswith("OBJECT") else None]
    for (
        quoted_key,
        plain_key,
        type_name,
        open_bracket,
        close_bracket,
    ) in _SCHEMA_TOKEN_PATTERN.findall(shape)[1:]:
        if close_bracket:
            prefixes.pop()
            continue
        path = (
            None
            if prefixes[-1] is None
            else prefixes[-1] + (plain_key or quoted_key.replace("``", "`"))
        )
        if path is not None:
            fields.add((path, _JSON_TYPES.get(type_name, "number")))
        if open_bracket:
            prefixes.append(
                f"{path}." if path is not None and type_name == "OBJECT" else None
            )
    return list(fields)


def csv_header_drift_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct headers of the result files and the expected columns missing from each."""
    return csv_header_drift(read_table(spark, data_dir, "result_files"))


def snapshot_changes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fixtures added, changed or withdrawn between consecutive fetches of each result file."""
    return snapshot_changes(read_table(spark, data_dir, "result_files"))


def event_payload_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event payload fields and their types."""
    return event_payload_profile(read_table(spark, data_dir, "raw_event_docs"))
