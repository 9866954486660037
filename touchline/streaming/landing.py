"""Ingest fetched files as they arrive. Loads are idempotent, so replaying a micro-batch adds no duplicates."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.plans.events_load import load_event_files
from touchline.plans.refresh import RefreshResult, RefreshPolicy, refresh
from touchline.plans.warehouse import LoadReport, Warehouse
from touchline.streaming.sinks import drain

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def stream_result_files(
    warehouse: Warehouse, files: DataFrame, policy: RefreshPolicy = RefreshPolicy()
) -> list[RefreshResult]:
    """Refresh the warehouse once per available micro-batch of result files, then stop.

    Models are rebuilt and tested on every batch, so late-arriving matches are ordered correctly by date. Freshness
    is evaluated at the latest fetch time seen so far rather than wall-clock time, so a backlog can be processed.
    """
    refresh_results = []

    def process_batch(batch_df: DataFrame, _: int) -> None:
        timestamps = (
            warehouse.table("refresh_runs")
            .read()
            .select("checked_at")
            .union(batch_df.select("fetched_at"))
        )
        (latest_micros,) = timestamps.agg(F.unix_micros(F.max("checked_at"))).first()
        if latest_micros is not None:
            now = _EPOCH + timedelta(microseconds=latest_micros)
            refresh_results.append(
                refresh(
                    warehouse, batch_df, now, replace(policy, build_when_stale=True)
                )
            )

    drain(files, f"{warehouse.root}/streams/result_files", process_batch)
    return refresh_results


def stream_event_files(warehouse: Warehouse, files: DataFrame) -> list[LoadReport]:
    """Ingest the first valid, non-empty file for each match from a stream of event files, then stop."""
    reports = []
    checkpoint = f"{warehouse.root}/streams/event_files"
    drain(
        files,
        checkpoint,
        lambda batch_df, _: reports.append(load_event_files(warehouse, batch_df)),
    )
    return reports
