"""Streaming monitors for the raw match table: daily load metrics and gaps between deliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.scoring import is_known_result
from touchline.functions.time import microseconds, microseconds_between, utc_date
from touchline.models.staging import stg_matches
from touchline.quality.freshness import LATE_AFTER_DAYS, FreshnessLimits, load_lag_days
from touchline.schemas import FIXTURE_KEY
from touchline.session import materialize
from touchline.streaming.sinks import LatestRows, drain, keep_current, state_folder

_DELIVERY_SESSION_SCHEMA = "division string, first_loaded_at timestamp, last_loaded_at timestamp, row_count bigint"


def follow_daily_loads(raw_matches: DataFrame, folder: str) -> DataFrame:
    """Count loaded, invalid and late rows per UTC load date and season."""
    counts = (
        stg_matches(raw_matches, "ingested_at", *FIXTURE_KEY)
        .groupBy(utc_date("ingested_at").alias("load_date"), "source_season")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.concat(*FIXTURE_KEY).isNull()).alias("null_keys"),
            F.count_if(F.isnull("result") | ~is_known_result()).alias("bad_results"),
            F.count_if(F.isnull("match_date")).alias("bad_dates"),
            F.count_if(load_lag_days() > LATE_AFTER_DAYS).alias("late_rows"),
        )
    )
    return keep_current(
        counts, ["load_date", "source_season"], state_folder(raw_matches, folder)
    )


def stream_delivery_sessions(
    raw_matches: DataFrame, folder: str, limits: FreshnessLimits = FreshnessLimits()
) -> DataFrame:
    """Sessionize deliveries by division. A gap between sessions means the division's data went stale.

    Each micro-batch is aggregated into intervals and merged with only the stored sessions within the session gap.
    A late row can merge two sessions or move a session's start; the superseded session is tombstoned with count 0.
    """
    gap = microseconds(limits.error_after)
    key = ["division", "first_loaded_at"]
    sessions = LatestRows(
        raw_matches.sparkSession,
        state_folder(raw_matches, folder),
        _DELIVERY_SESSION_SCHEMA,
        key,
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Rows in the same gap-sized time bucket always share a session, so they can be aggregated before the shuffle.
        bucket = F.unix_micros("ingested_at") - F.pmod(
            F.unix_micros("ingested_at"), F.lit(gap + 1)
        )
        intervals = batch_df.groupBy(
            F.col("div_raw").alias("division"), bucket.alias("slot")
        ).agg(
            F.min("ingested_at").alias("first_loaded_at"),
            F.max("ingested_at").alias("last_loaded_at"),
            F.count("*").alias("row_count"),
        )
        new = materialize(intervals.drop("slot"))
        stored = sessions.read().where("row_count > 0")
        distance = F.greatest(
            microseconds_between(stored.last_loaded_at, new.first_loaded_at),
            microseconds_between(new.last_loaded_at, stored.first_loaded_at),
        )
        affected = stored.join(
            new,
            stored.division.eqNullSafe(new.division) & (distance <= gap),
            "left_semi",
        )
        combined = affected.withColumn("is_stored", F.lit(True)).unionByName(
            new.withColumn("is_stored", F.lit(False))
        )
        sessions.update(_merge_sessions(combined, gap), batch_id)

    drain(
        raw_matches.select("div_raw", "ingested_at"), sessions.checkpoint, merge_batch
    )
    return sessions.read().where("row_count > 0")


def _merge_sessions(intervals: DataFrame, gap: int) -> DataFrame:
    """Merge intervals into sessions, emitting a tombstone (`row_count` 0) for each superseded stored session."""
    # A division has at most two intervals per gap length, so window size is bounded by the time span, not row count.
    ordered_window = Window.partitionBy("division").orderBy(
        "first_loaded_at", "is_stored"
    )
    prev_max_end = F.max("last_loaded_at").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = F.coalesce(
        microseconds_between(prev_max_end, "first_loaded_at") > gap, F.lit(True)
    )
    session_start = F.max(F.when(F.col("opens"), F.col("first_loaded_at"))).over(
        ordered_window
    )
    session_window = Window.partitionBy("division", "start")
    totals = {
        "last_loaded_at": F.max("last_loaded_at").over(session_window),
        "row_count": F.when(
            F.col("opens"), F.sum("row_count").over(session_window)
        ).otherwise(0),
    }
    merged = (
        intervals.withColumn("opens", is_session_start)
        .withColumn("start", session_start)
        .withColumns(totals)
    )
    return merged.where("opens OR is_stored AND first_loaded_at > start").drop(
        "is_stored", "opens", "start"
    )
