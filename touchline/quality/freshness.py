"""Freshness checks for the results feed, overall and per division."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.errors import StaleSource
from touchline.functions.time import microseconds, microseconds_between, utc_date
from touchline.models.staging import stg_matches
from touchline.sources.tables import read_table

log = logging.getLogger(__name__)

# The source is polled twice a week, so a result with a longer load lag has missed a poll.
LATE_AFTER_DAYS = 4

SOURCE_CHECK_TIMES = tuple(datetime(2026, 3, day, 14, tzinfo=UTC) for day in (5, 9, 12))
DIVISION_CHECK_TIME = datetime(2026, 3, 3, 14, tzinfo=UTC)


@dataclass(frozen=True)
class FreshnessLimits:
    """Thresholds for the time since a table last received a row. Increase them for the off-season."""

    warn_after: timedelta = timedelta(days=4)
    error_after: timedelta = timedelta(days=8)

    def status(self, age_microseconds: Column) -> Column:
        """Return 'pass', 'warn' or 'error'. An age equal to a threshold does not breach it; a null age is an error."""
        return (
            F.when(
                age_microseconds.isNull()
                | (age_microseconds > microseconds(self.error_after)),
                "error",
            )
            .when(age_microseconds > microseconds(self.warn_after), "warn")
            .otherwise("pass")
        )


def load_lag_days() -> Column:
    """Return the number of days from a staged match's date to its UTC ingestion date."""
    return F.datediff(utc_date("ingested_at"), "match_date")


def source_freshness(
    raw: DataFrame,
    check_times: Sequence[datetime],
    limits: FreshnessLimits = FreshnessLimits(),
) -> DataFrame:
    """Return the age of a raw table's latest row and the freshness status at each check time."""
    latest_load = raw.agg(F.max("ingested_at").alias("max_loaded_at"))
    checks = latest_load.select(
        F.explode(F.array(*map(F.lit, check_times))).alias("checked_at"),
        "max_loaded_at",
    )
    return checks.withColumn(
        "age", microseconds_between("max_loaded_at", "checked_at")
    ).select(
        "checked_at",
        "max_loaded_at",
        F.expr("(age - pmod(age, 1000000)) div 1000000 AS age_seconds"),
        limits.status(F.col("age")).alias("status"),
    )


def require_fresh(
    raw: DataFrame, now: datetime, limits: FreshnessLimits = FreshnessLimits()
) -> str:
    """Return the table's status, raising `StaleSource` on 'error'. A warning is only logged."""
    check = source_freshness(raw, [now], limits).first()
    detail = (
        "is empty"
        if check.age_seconds is None
        else f"got its last row {timedelta(0, check.age_seconds)} ago"
    )
    if check.status == "error":
        raise StaleSource(f"The raw table {detail}.")
    if check.status == "warn":
        log.warning("The raw table %s.", detail)
    return check.status


def division_freshness(
    raw: DataFrame, now: datetime, limits: FreshnessLimits = FreshnessLimits()
) -> DataFrame:
    """Return the freshness status and late-arriving row count per division.

    In the table-level check, one active division can mask stale or late data in the others.
    """
    max_loaded_at = F.max("ingested_at")
    return (
        stg_matches(raw, "ingested_at")
        .withColumn("lag", load_lag_days())
        .groupBy("division")
        .agg(
            F.count("*").alias("row_count"),
            max_loaded_at.alias("max_loaded_at"),
            limits.status(microseconds_between(max_loaded_at, F.lit(now))).alias(
                "status"
            ),
            F.count_if(F.col("lag") > LATE_AFTER_DAYS).alias("late_rows"),
            F.max("lag").alias("max_lag_days"),
        )
    )


def source_freshness_query(
    spark: SparkSession,
    data_dir: str,
    check_times: Sequence[datetime] = SOURCE_CHECK_TIMES,
) -> DataFrame:
    """Return the freshness status of the raw match table at each check time."""
    return source_freshness(read_table(spark, data_dir, "raw_matches"), check_times)


def division_freshness_query(
    spark: SparkSession, data_dir: str, now: datetime = DIVISION_CHECK_TIME
) -> DataFrame:
    """Return the freshness status and late-arriving row count per division."""
    return division_freshness(read_table(spark, data_dir, "raw_matches"), now)
