"""Incrementally update the stored `team_form` table to match a full rebuild, recomputing only the affected rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.models.marts import (
    FORM_INPUT_COLUMNS,
    FORM_LENGTH,
    FORM_SORT_COLUMNS,
    form_inputs,
    team_form,
    with_rolling_form,
)
from touchline.models.staging import stg_matches
from touchline.operators.keyed import descending, repeat_rows, top_rows_per_key
from touchline.plans.results_load import load_results
from touchline.plans.warehouse import Warehouse
from touchline.schemas import MART_SCHEMAS
from touchline.session import materialize
from touchline.sources.store import PartitionedTable
from touchline.sources.tables import read_table

# The match date in epoch days. Null dates sort last in a team's history.
_MATCH_DAY_SQL = "coalesce(unix_date(match_date), 2147483647)"
# Affected teams are tracked per hash bucket. This bounds the lookup table, so it can be broadcast and joined without
# shuffling the stored rows. An unaffected team that shares a bucket is recomputed with identical results.
_TEAM_BUCKETS = 2**21
_ROLLING_SUM_COLUMNS = [
    f"{name}_last_{FORM_LENGTH}" for name in ("points", "goal_diff")
]


def form_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the form table, partitioned by year. Its version is one more than the raw table version it reflects."""
    year = F.expr("coalesce(year(match_date), 0)")
    return PartitionedTable(
        warehouse.spark, f"{warehouse.root}/team_form", MART_SCHEMAS["team_form"], year
    )


def update_form(warehouse: Warehouse) -> DataFrame:
    """Bring the form table up to date with the raw match table, and return the rows that changed.

    The table is fully rebuilt on the first run, and on the first run after existing raw rows are modified.
    """
    raw = warehouse.table("raw_matches")
    form = form_table(warehouse)
    processed_version = form.versions.latest() - 1
    latest_version = raw.version()
    stored = form.read()
    if processed_version == latest_version:
        return changed_rows(stored.limit(0), stored.limit(0))
    if processed_version < raw.edition():
        rebuilt = team_form(
            _with_binary_ids(stg_matches(raw.read(as_of=latest_version)))
        )
        form.write(_with_hex_ids(rebuilt), latest_version + 1, whole=True)
        return changed_rows(stored, form.read())

    new_rows = form_inputs(
        stg_matches(raw.read_added(after=processed_version, as_of=latest_version))
    )
    affected = materialize(
        _with_bucket(new_rows)
        .groupBy("bucket")
        .agg(F.expr(f"min({_MATCH_DAY_SQL}) AS since"))
    )
    recomputed = _recompute_form(stored, new_rows, affected)
    changed = recomputed.where(
        ~F.struct(*_ROLLING_SUM_COLUMNS).eqNullSafe(F.col("old_sums"))
    )
    years = {year for (year,) in changed.select(form.partition).distinct().collect()}
    unaffected = (
        _with_recompute_start(form.read(years), affected)
        .where(f"since IS NULL OR {_MATCH_DAY_SQL} < since")
        .drop("since")
    )
    rewritten = recomputed.where(form.partition.isin(years)).drop("old_sums")
    form.write(unaffected.unionByName(rewritten), latest_version + 1, whole=False)
    outdated = changed.where("old_sums IS NOT NULL").select(
        *FORM_INPUT_COLUMNS, "old_sums.*"
    )
    return changed_rows(outdated, changed.drop("old_sums"))


def _recompute_form(
    stored: DataFrame, new_rows: DataFrame, affected: DataFrame
) -> DataFrame:
    """Recompute the affected teams' rows from the earliest new match date onward. Stored rows carry their `old_sums`."""
    history = _with_recompute_start(_with_binary_ids(stored), affected).where(
        "since IS NOT NULL"
    )
    history = history.select(
        *FORM_INPUT_COLUMNS,
        F.struct(*_ROLLING_SUM_COLUMNS).alias("old_sums"),
        F.expr(f"{_MATCH_DAY_SQL} < since AS lead_in"),
    )
    lookback = top_rows_per_key(
        history.where("lead_in"),
        ["team"],
        descending(FORM_SORT_COLUMNS),
        FORM_LENGTH - 1,
    )
    required_history = materialize(
        history.where("NOT lead_in").unionByName(lookback.drop("place")), "zstd"
    )
    window_input = required_history.unionByName(
        _with_binary_ids(new_rows).withColumn("lead_in", F.lit(False)),
        allowMissingColumns=True,
    )
    return _with_hex_ids(
        materialize(
            with_rolling_form(window_input).where("NOT lead_in").drop("lead_in"), "zstd"
        )
    )


def _with_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("bucket", F.pmod(F.xxhash64("team"), F.lit(_TEAM_BUCKETS)))


def _with_recompute_start(df: DataFrame, affected: DataFrame) -> DataFrame:
    """Add `since`, the first day to recompute for each row's team, or null if its bucket is unaffected."""
    return _with_bucket(df).join(F.broadcast(affected), "bucket", "left").drop("bucket")


def _with_binary_ids(df: DataFrame) -> DataFrame:
    """Convert `match_id` to binary, which halves its size and preserves its sort order.

    The MD5 hash accounts for most of a row's size and does not compress.
    """
    return df.withColumn("match_id", F.unhex("match_id"))


def _with_hex_ids(df: DataFrame) -> DataFrame:
    return df.withColumn("match_id", F.lower(F.hex("match_id")))


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two tables as multisets, labelling extra rows in `after` as 'added' and those in `before` as 'removed'."""
    signed = after.selectExpr("*", "1 AS surplus").unionByName(
        before.selectExpr("*", "-1 AS surplus")
    )
    net_counts = (
        signed.groupBy(*after.columns)
        .agg(F.sum("surplus").alias("surplus"))
        .where("surplus != 0")
    )
    labelled = net_counts.selectExpr(
        "if(surplus > 0, 'added', 'removed') AS change_type",
        *after.columns,
        "abs(surplus) AS n",
    )
    return (
        labelled.where("n = 1")
        .drop("n")
        .unionByName(repeat_rows(labelled.where("n > 1"), "n"))
    )


def form_incremental_update_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the form rows that change when the fetched result files are loaded into a scratch warehouse."""
    warehouse = Warehouse.scratch(spark, history=data_dir)
    update_form(warehouse)
    load_results(warehouse, read_table(spark, data_dir, "result_files"))
    return update_form(warehouse)
