"""Read fetched match lists and event files, each of which is one JSON array of objects.

Files are validated first, and only valid ones are exploded into rows. Validation is all or nothing: a single
element with a missing id rejects the whole file.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.json_text import (
    element_fields,
    extract_raw_objects,
    with_document,
)
from touchline.operators.sizing import repartition_if_small
from touchline.schemas import ARRIVAL_ORDER
from touchline.sources.result_files import was_fetched
from touchline.sources.tables import read_table

ELEMENT_ARRIVAL_ORDER = [*ARRIVAL_ORDER, "element_no"]


def vet_match_files(files: DataFrame) -> DataFrame:
    """Validate match lists: every element must be an object with an integer `match_id`."""
    return _validate_files(files, "match_id", "bigint")


def vet_event_files(files: DataFrame) -> DataFrame:
    """Validate event files: every element must be an object with a string `id`."""
    return _validate_files(files, "id", "string")


def _validate_files(files: DataFrame, id_field: str, id_type: str) -> DataFrame:
    """Add the element `ids` and a rejection `reason`, which is null for valid files."""
    parsed = with_document(repartition_if_small(files, ["fetch_id"]), "body")
    # Wrapping the array in a generator evaluates it once per file, even when later steps filter on it.
    with_ids = parsed.withColumn(
        "ids", F.explode(F.array(element_fields(id_field, id_type)))
    )
    reason = (
        F.when(~was_fetched(), "fetch_failed")
        .when(F.isnull("document"), "invalid_json")
        .when(F.isnull("ids"), "not_array")
        .when(F.exists("ids", F.isnull), "missing_key")
    )
    return with_ids.withColumn("reason", reason).drop("document")


def scan_match_json(validated_files: DataFrame) -> DataFrame:
    """Return one row per match in each valid match list. Competition and season come from the request."""
    return _explode_elements(
        validated_files, ["competition_id", "season_id"], "match_id", "match_json"
    )


def scan_event_json(validated_files: DataFrame) -> DataFrame:
    """Return one row per event in each valid file. The match id comes from the request."""
    return _explode_elements(validated_files, ["match_id"], "event_id", "event_json")


def distinct_events(validated_files: DataFrame) -> DataFrame:
    """Like `scan_event_json`, but deduplicate by id within each file, keeping the first element. Needs no shuffle."""
    first_indices_sql = """transform(
        filter(sorted, (listing, at) -> NOT listing.id <=> get(sorted, at - 1).id), listing -> listing.place
    )"""
    sorted_ids_sql = "sort_array(transform(ids, (id, place) -> struct(id, place)))"
    indices = F.expr(
        f"transform(array({sorted_ids_sql}), sorted -> {first_indices_sql})[0]"
    )
    return _explode_elements(
        validated_files, ["match_id"], "event_id", "event_json", F.sort_array(indices)
    )


def _explode_elements(
    validated_files: DataFrame,
    request_columns: list[str],
    id_column: str,
    payload_column: str,
    indices: Column | None = None,
) -> DataFrame:
    """Explode each valid file into one row per element, optionally limited to the given zero-based `indices`."""
    indices = (
        F.expr("transform(ids, (id, place) -> place)") if indices is None else indices
    )

    def build_element_structs(payloads: Column) -> Column:
        return F.transform(
            indices, lambda i: F.struct(i + 1, F.col("ids")[i], payloads[i])
        )

    # Passing the payloads as a lambda argument splits the body once instead of once per index.
    element_structs = F.transform(
        F.array(extract_raw_objects("body")), build_element_structs
    )[0]
    element_columns = F.inline(element_structs).alias(
        "element_no", id_column, payload_column
    )
    exploded = validated_files.where("reason IS NULL").select(
        "fetch_id", *request_columns, "fetched_at", element_columns
    )
    return exploded.select(
        "fetch_id",
        "element_no",
        *request_columns,
        id_column,
        payload_column,
        "fetched_at",
    )


def listed_matches(validated_files: DataFrame) -> DataFrame:
    """Return one row per match entry in each valid match list, without the payloads."""
    valid_files = validated_files.where("reason IS NULL")
    return valid_files.select(
        F.explode("ids").alias("match_id"),
        "competition_id",
        "season_id",
        *ARRIVAL_ORDER,
    )


def refused_files(validated_files: DataFrame, feed: str) -> DataFrame:
    """Return each invalid file's rejection reason and, if ids are missing, their count and first position."""
    missing_ids_expr = "CASE WHEN reason = 'missing_key' THEN transform(ids, id -> id IS NULL) END AS lacking"
    return (
        validated_files.where("reason IS NOT NULL")
        .selectExpr("fetch_id", "reason", missing_ids_expr)
        .selectExpr(
            f"'{feed}' AS feed",
            "fetch_id",
            "reason",
            "array_size(array_remove(lacking, false)) AS bad_elements",
            "cast(array_position(lacking, true) AS int) AS first_bad_position",
        )
    )


def scan_match_json_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete match objects from every valid match list."""
    return scan_match_json(vet_match_files(read_table(spark, data_dir, "match_files")))


def scan_event_json_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete event objects from every valid event file."""
    return scan_event_json(vet_event_files(read_table(spark, data_dir, "event_files")))


def enforce_required_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON files that would write a null to a required raw column, with the reason for each."""
    rejected_match_files = refused_files(
        vet_match_files(read_table(spark, data_dir, "match_files")), "matches"
    )
    rejected_event_files = refused_files(
        vet_event_files(read_table(spark, data_dir, "event_files")), "events"
    )
    return rejected_match_files.unionByName(rejected_event_files)
