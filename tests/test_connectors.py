"""Tests for fetching from sources and publishing to a database. No test opens a network port."""

import io
import re
import urllib.error
import urllib.request

import pytest
from pyspark.sql import functions as F

from tests.compare import get_executed_plan
from tests.made_up import create_df, march_timestamp, results_csv
from touchline.errors import FetchFailed
from touchline.plans.events_load import load_match_documents
from touchline.plans.poll import poll
from touchline.plans.results_load import load_results
from touchline.sources.fetch import (
    FetchPolicy,
    escape_path,
    feed_responses,
    fetch_files,
    fetch_sources,
    require_complete,
)
from touchline.sources.manifest import LIST_TABLES, configured_requests, build_requests
from touchline.sources.tables import read_table


def test_snapshots_preserve_raw_bytes_of_each_poll(spark, warehouse, tmp_path):
    # The second file is synthetic and deliberately not valid UTF-8.
    contents = {"E0": b"\xef\xbb\xbfDiv\r\nE0\r\n", "E1": b"Div\n\xff\x00", "E2": b""}
    mirror = tmp_path / "mirror" / "2526"
    mirror.mkdir(parents=True)
    for division, content in contents.items():
        (mirror / f"{division}.csv").write_bytes(content)
    keys_df = create_df(
        spark,
        "division string, season string",
        [(division, "2526") for division in (*contents, "E3")],
    )
    landing = warehouse.table("landing")
    base_urls = {"results": mirror.parent.as_uri()}

    first_snapshot = fetch_sources(
        landing, build_requests("results", keys_df), base_urls, march_timestamp(5)
    )
    (mirror / "E0.csv").write_bytes(b"changed")
    (mirror / "E3.csv").write_bytes(b"new")
    require_complete(
        fetch_sources(
            landing, build_requests("results", keys_df), base_urls, march_timestamp(9)
        )
    )

    assert dict(first_snapshot.select("division", "content").collect()) == contents | {
        "E3": None
    }
    with pytest.raises(FetchFailed, match="2526/E3.csv"):
        require_complete(first_snapshot)
    assert landing.read().select("fetch_id").distinct().count() == 8
    assert {
        row.division
        for row in feed_responses(first_snapshot, "results")
        .where("body IS NULL")
        .collect()
    } == {"E1", "E3"}


@pytest.mark.parametrize(
    ("answers", "status", "content"),
    [
        ([200], 200, b"body"),
        ([404], 404, None),
        ([206], 206, None),
        ([503, TimeoutError(), 200], 200, b"body"),
        ([429, 429, TimeoutError()], None, None),
    ],
)
def test_retries_only_transient_failures(monkeypatch, answers, status, content):
    calls = []

    def fake_urlopen(url, timeout):
        calls.append((url, timeout))
        outcome = answers[len(calls) - 1]
        if isinstance(outcome, Exception):
            raise outcome
        if outcome >= 400:
            raise urllib.error.HTTPError(url, outcome, "refused", {}, None)
        return urllib.request.addinfourl(io.BytesIO(b"body"), {}, url, outcome)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    request = {"feed": "results", "path": "2526/E 0.csv"}
    base_urls = {"results": "https://source.invalid/data/"}
    (response,) = fetch_files([request], base_urls, FetchPolicy(retry_delay_seconds=0))
    assert (response["http_status"], response.get("content")) == (status, content)
    assert calls == [("https://source.invalid/data/2526/E%200.csv", 30)] * len(answers)


def test_escape_path_prevents_path_traversal():
    assert escape_path("../a?b#c/%.csv") == "%2E%2E/a%3Fb%23c/%25.csv"


def test_large_season_list_yields_each_request_once(spark):
    divisions = spark.range(3).selectExpr("id AS entry_id", "string(id) AS division")
    seasons = spark.range(5000).selectExpr(
        "id AS entry_id", "string(id div 2) AS season"
    )
    requests = configured_requests(
        divisions, seasons, create_df(spark, "competition_list", [])
    )
    assert tuple(requests.agg(F.count("*"), F.countDistinct("path")).first()) == (
        7500,
        7500,
    )


def test_small_season_list_avoids_join(spark, awkward_dir):
    requests = configured_requests(
        *[read_table(spark, awkward_dir, name) for name in LIST_TABLES]
    )
    assert not re.search("Join|Cartesian", get_executed_plan(requests))


@pytest.mark.parametrize("connections", [1, 4, 7])
def test_first_list_entry_takes_precedence_regardless_of_concurrency(
    spark, warehouse, tmp_path, connections
):
    source_files = {
        f"matches/{match_id}/{season}.json": f'[{{"match_id": {match_id}}}]'
        for match_id in range(8)
        for season in (1, 2)
    }
    for goals, path in enumerate(
        ["2425/E1.csv", "2324/E1.csv", "2425/E0.csv", "2324/E0.csv"]
    ):
        source_files[path] = results_csv(
            *(f"E0,{day + 1}/1/2024,Ash,Birch,{goals},9,A" for day in range(goals + 1))
        )
    for path, text in source_files.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(text)
    pairs = [
        (competition_id, season) for season in (2, 1, 2) for competition_id in range(8)
    ]
    requests = configured_requests(
        create_df(spark, "division_list", [(3, "E1"), (2, "E0"), (1, "E1")]),
        create_df(spark, "season_list", [(2, "2324"), (1, "2425")]),
        create_df(
            spark,
            "competition_list",
            [(entry_id, *pair) for entry_id, pair in enumerate(pairs)],
        ),
    )
    base_urls = dict.fromkeys(["results", "matches"], str(tmp_path))
    snapshot = poll(
        warehouse,
        requests,
        base_urls,
        march_timestamp(5),
        FetchPolicy(connections=connections),
    )
    load_results(warehouse, feed_responses(snapshot, "results"))
    load_match_documents(warehouse, feed_responses(snapshot, "matches"))
    assert [
        row.fthg
        for row in warehouse.table("raw_matches").read().orderBy("date_raw").collect()
    ] == list("0123")
    assert [
        row.season_id for row in warehouse.table("raw_match_docs").read().collect()
    ] == [2] * 8
