"""Test that streaming jobs match their batch counterparts across restarts, late data and replayed micro-batches."""

import json
from datetime import timedelta

import pytest
from tests.made_up import (
    FIRST_SEASON_CSV,
    SECOND_SEASON_CSV,
    create_df,
    march_timestamp,
    raw_match,
    results_csv,
    write_table,
)
from touchline.schemas import SCHEMAS
from touchline.sources.tables import read_table
from touchline.streaming.landing import stream_event_files, stream_result_files
from touchline.streaming.monitors import follow_daily_loads, stream_delivery_sessions


def test_exact_eight_day_gap_extends_session_and_late_row_merges_sessions(
    spark, warehouse, tmp_path
):
    table = warehouse.table("raw_matches")

    def append_and_get_session_sizes(*timestamps) -> list[int]:
        rows = [
            raw_match("1/1/2024", "Ash", "Birch", div_raw=None, ingested_at=timestamp)
            for timestamp in timestamps
        ]
        table.append(create_df(spark, "raw_matches", rows), table.version())
        sessions = stream_delivery_sessions(table.read_stream(), f"{tmp_path}/job")
        return [row.row_count for row in sessions.orderBy("first_loaded_at").collect()]

    assert append_and_get_session_sizes(
        march_timestamp(25),
        march_timestamp(33),
        march_timestamp(41) + timedelta(microseconds=1),
    ) == [2, 1]
    assert append_and_get_session_sizes(march_timestamp(17), march_timestamp(100)) == [
        3,
        1,
        1,
    ]
    assert append_and_get_session_sizes(march_timestamp(35)) == [5, 1]
    assert append_and_get_session_sizes(march_timestamp(100), march_timestamp(108)) == [
        5,
        3,
    ]
    added_df = spark.read.parquet(f"{tmp_path}/job/rows/*/added")
    assert [row.row_count for row in added_df.where("increment = 3").collect()] == [3]


def test_daily_loads_are_counted_by_utc_date(spark, warehouse, tmp_path):
    table = warehouse.table("raw_matches")
    batches = [
        [
            raw_match("26/2/2026", "Ash", "Birch", ingested_at=march_timestamp(2)),
            raw_match("TBC", "Ash", None, ftr=None),
        ],
        [
            raw_match(
                "25/2/2026", "Ash", "Birch", ftr="h", ingested_at=march_timestamp(2.99)
            )
        ],
    ]
    for rows in batches:
        table.append(create_df(spark, "raw_matches", rows), table.version())
        counts = follow_daily_loads(table.read_stream(), f"{tmp_path}/job")
    assert list(map(tuple, counts.collect())) == [
        (march_timestamp(2).date(), "2324", 3, 1, 2, 1, 1)
    ]


def test_streamed_result_files_are_published_only_when_fresh(
    spark, warehouse, tmp_path
):
    def ingest_batch(filename: str, *responses: tuple):
        rows = [
            (day, "E0", "2324", march_timestamp(day), 200, body)
            for day, body in responses
        ]
        write_table(tmp_path / "inbox" / filename, "result_files", rows)
        stream = spark.readStream.schema(SCHEMAS["result_files"]).parquet(
            str(tmp_path / "inbox")
        )
        (result,) = stream_result_files(warehouse, stream)
        assert stream_result_files(warehouse, stream) == []
        return (
            result.outcome,
            result.rows_inserted,
            result.marts.read("team_form").count(),
        )

    assert ingest_batch("first", (5, SECOND_SEASON_CSV)) == ("published", 4, 8)
    assert ingest_batch(
        "repeat and late",
        (5, SECOND_SEASON_CSV),
        (6, FIRST_SEASON_CSV),
        (20, results_csv()),
    ) == ("stale", 3, 14)
    assert warehouse.published().read("team_form").count() == 8


def test_loads_first_valid_event_file_per_match(spark, warehouse, tmp_path):
    def ingest_batch(day: int, events_by_match: dict) -> list[tuple]:
        rows = [
            (
                10 * day + match_id,
                match_id,
                march_timestamp(day),
                200,
                json.dumps(events),
            )
            for match_id, events in events_by_match.items()
        ]
        write_table(tmp_path / "inbox" / str(day), "event_files", rows)
        stream = spark.readStream.schema(SCHEMAS["event_files"]).parquet(
            str(tmp_path / "inbox")
        )
        return [
            (load.inserted, load.refused)
            for load in stream_event_files(warehouse, stream)
        ]

    one_event = [{"id": "a"}]
    two_events = [{"id": "a"}, {"id": "b"}]
    assert ingest_batch(5, {1: one_event, 2: [], 3: [{}]}) == [(1, 1)]
    assert ingest_batch(9, {1: two_events, 2: two_events, 3: one_event}) == [(3, 0)]
    assert dict(
        warehouse.table("raw_event_docs").read().groupBy("match_id").count().collect()
    ) == {1: 1, 2: 2, 3: 1}
