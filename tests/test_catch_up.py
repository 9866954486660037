"""Catch-up runs process each file exactly once and record accurate progress, wherever a run crashes."""

import itertools
import json

import pytest

from tests.compare import assert_tables_equal
from tests.made_up import create_df, march_timestamp, results_csv, write_table
from touchline.cli import main
from touchline.plans import events_load, results_load
from touchline.plans.catch_up import catch_up, catch_up_load_query, load_progress
from touchline.plans.poll import poll_and_load
from touchline.plans.warehouse import RAW_TABLES, Warehouse
from touchline.sources.fetch import FetchPolicy
from touchline.sources.manifest import LIST_TABLES, configured_requests
from touchline.sources.store import Versions
from touchline.sources.tables import read_table

ONE, TWO, THREE = (f"E0,{day}/1/2024,Ash,Birch,1,0,H" for day in (1, 2, 3))


def match_list_json(*match_ids: int) -> str:
    return json.dumps([{"match_id": match_id} for match_id in match_ids])


def events(ids: str) -> str:
    return json.dumps([{"id": event_id} for event_id in ids])


@pytest.fixture
def responses(spark) -> dict:
    results = [
        (1, 200, results_csv(ONE, TWO)),
        (2, 503, "busy"),
        (3, 200, results_csv(TWO, THREE)),
    ]
    match_lists = [(1, match_list_json(7, 8, 7)), (2, '[{"match_id": 9}, {}]')]
    event_files = [
        (1, 7, "[]"),
        (2, 7, events("aba")),
        (3, 7, events("abc")),
        (4, 8, "[{}]"),
        (5, 9, events("a")),
    ]
    return {
        "results": create_df(
            spark,
            "result_files",
            [
                (n, "E0", "2324", march_timestamp(5), *response)
                for n, *response in results
            ],
        ),
        "matches": create_df(
            spark,
            "match_files",
            [(n, 1, 1, march_timestamp(9), 200, body) for n, body in match_lists],
        ),
        "events": create_df(
            spark,
            "event_files",
            [
                (n, match_id, march_timestamp(5), 200, body)
                for n, match_id, body in event_files
            ],
        ),
    }


def get_feed_progress(warehouse: Warehouse, responses: dict) -> dict[str, list[tuple]]:
    rows = sorted(load_progress(warehouse, responses).collect())
    return {feed: [row[2:] for row in rows if row.feed == feed] for feed in responses}


def test_parses_each_file_once_and_defers_events_until_match_is_listed(
    warehouse, responses, monkeypatch
):
    def spy_on_parser(feed: str, parse):
        return lambda files: parsed.extend(
            f"{feed} {row.fetch_id}" for row in files.collect()
        ) or parse(files)

    def run_and_get_parsed(*feeds: str) -> list[str]:
        parsed.clear()
        catch_up(warehouse, {feed: responses[feed] for feed in feeds})
        return sorted(parsed)

    parsed = []
    monkeypatch.setattr(
        results_load,
        "scan_match_csv",
        spy_on_parser("results", results_load.scan_match_csv),
    )
    monkeypatch.setattr(
        events_load,
        "vet_match_files",
        spy_on_parser("matches", events_load.vet_match_files),
    )
    monkeypatch.setattr(
        events_load,
        "vet_event_files",
        spy_on_parser("events", events_load.vet_event_files),
    )
    assert run_and_get_parsed("results", "events") == [
        "results 1",
        "results 2",
        "results 3",
    ]
    assert run_and_get_parsed(*responses) == [
        "events 1",
        "events 2",
        "events 3",
        "events 4",
        "matches 1",
        "matches 2",
    ]
    assert run_and_get_parsed(*responses) == []
    assert get_feed_progress(warehouse, responses) == {
        "results": [(1, 2), (1, 0), (1, 1)],
        "matches": [(2, 2), (2, 0)],
        "events": [(2, 0), (2, 2), (2, 0), (2, 0), (None, 0)],
    }


def test_recovery_from_alternating_commit_failures_matches_uninterrupted_load(
    spark, warehouse, responses, settings
):
    def flaky_commit(versions: Versions, staged: str, version: int) -> str:
        if versions.folder.startswith(f"{warehouse.root}/raw_") and next(
            crash_schedule
        ):
            raise ConnectionError("a made-up crash")
        return original_commit(versions, staged, version)

    baseline = Warehouse.scratch(spark)
    results_load.load_results(baseline, responses["results"])
    events_load.load_events(baseline, responses["matches"], responses["events"])

    settings({"spark.touchline.bytesPerCommit": 70})
    original_commit = Versions.commit
    crash_schedule = itertools.cycle([False, True])
    restarts = 0
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Versions, "commit", flaky_commit)
        while restarts < 20:
            try:
                catch_up(Warehouse(spark, warehouse.root), responses)
                break
            except ConnectionError:
                restarts += 1
    assert 3 <= restarts < 20
    assert get_feed_progress(warehouse, responses) == {
        "results": [(1, 2), (1, 0), (1, 1)],
        "matches": [(1, 2), (1, 0)],
        "events": [(1, 0), (1, 2), (1, 0), (1, 0), (None, 0)],
    }
    for name in (*RAW_TABLES.values(), "refused_files"):
        assert_tables_equal(warehouse.table(name).read(), baseline.table(name).read())


def test_poll_and_load_follows_list_order_and_is_idempotent(
    spark, warehouse, tmp_path, capsys
):
    mirror = tmp_path / "mirror"
    lists_dir = tmp_path / "lists"
    source_files = {
        "2324/E1.csv": results_csv(ONE, TWO),
        "2223/E1.csv": "<html></html>",
        "2324/E0.csv": results_csv(ONE, TWO, THREE),
        "matches/2/1.json": match_list_json(9, 7),
        "matches/1/1.json": match_list_json(8, 7, 6),
        "events/7.json": events("aba"),
        "events/8.json": "[",
        "events/9.json": "[]",
    }
    for path, text in source_files.items():
        (mirror / path).parent.mkdir(parents=True, exist_ok=True)
        (mirror / path).write_text(text)
    entries = (
        [(2, "E0"), (1, "E1"), (3, "E1")],
        [(2, "2223"), (1, "2324")],
        [(2, 1, 1), (1, 2, 1)],
    )
    for name, rows in zip(LIST_TABLES, entries):
        write_table(lists_dir / f"{name}.parquet", name, rows)

    requests = configured_requests(
        *[read_table(spark, lists_dir, name) for name in LIST_TABLES]
    )
    base_urls = dict.fromkeys(RAW_TABLES, str(mirror))
    assert sorted(
        poll_and_load(
            warehouse,
            requests,
            base_urls,
            march_timestamp(5),
            FetchPolicy(connections=3),
        ).collect()
    ) == [
        ("events", 1, "events/9.json", "landed", 0),
        ("events", 2, "events/7.json", "landed", 2),
        ("events", 3, "events/8.json", "unusable", 0),
        ("events", 4, "events/6.json", "missing", 0),
        ("matches", 1, "matches/2/1.json", "landed", 2),
        ("matches", 2, "matches/1/1.json", "landed", 2),
        ("results", 1, "2324/E1.csv", "landed", 2),
        ("results", 2, "2223/E1.csv", "unusable", 0),
        ("results", 3, "2324/E0.csv", "landed", 1),
        ("results", 4, "2223/E0.csv", "missing", 0),
    ]

    source_args = [
        "--lists",
        str(lists_dir),
        "--results-base",
        str(mirror),
        "--documents-base",
        str(mirror),
    ]
    assert (
        main(["poll-and-load", "--warehouse", warehouse.root, *source_args], spark) == 1
    )
    assert "4 files could not be landed" in capsys.readouterr().err
    assert [warehouse.table(name).read().count() for name in RAW_TABLES.values()] == [
        3,
        4,
        2,
    ]
    assert warehouse.table("landing").read().where("match_id = 7").count() == 1
    assert main(["catch-up", "--warehouse", warehouse.root], spark) == 0
    assert capsys.readouterr().out.count("0 rows inserted, 0 files newly refused") == 3
