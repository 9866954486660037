"""End-to-end CLI tests, from polling a local mirror to querying the published marts with SQL."""

import json

import pytest

from tests.made_up import (
    FIRST_SEASON_CSV,
    SECOND_SEASON_CSV,
    march_timestamp,
    write_table,
)
from touchline.cli import main
from touchline.plans import events_load, results_load
from touchline.plans.warehouse import Warehouse


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(*args: str) -> tuple[int, str]:
        exit_code = main([*args, "--warehouse", str(tmp_path / "warehouse")], spark)
        return exit_code, "".join(capsys.readouterr())

    yield run_command
    spark.catalog.setCurrentDatabase("default")


def test_poll_refresh_and_query(run, tmp_path):
    mirror = tmp_path / "mirror"
    lists_dir = tmp_path / "lists"
    source_files = {
        "2223/E0.csv": FIRST_SEASON_CSV,
        "2324/E0.csv": SECOND_SEASON_CSV,
        "matches/1/2.json": json.dumps([{"match_id": 7}, {"match_id": 8}]),
        "events/7.json": json.dumps([{"id": "a"}, {"id": "b"}]),
    }
    for path, text in source_files.items():
        (mirror / path).parent.mkdir(parents=True)
        (mirror / path).write_bytes(text.encode())
    write_table(lists_dir / "division_list.parquet", "division_list", [(1, "E0")])
    write_table(
        lists_dir / "season_list.parquet", "season_list", [(1, "2223"), (2, "2324")]
    )
    write_table(lists_dir / "competition_list.parquet", "competition_list", [(1, 1, 2)])

    source_args = ["--results-base", str(mirror), "--documents-base", str(mirror)]
    exit_code, output = run(
        "poll", "--lists", str(lists_dir), *source_args, "--now", "2026-03-05"
    )
    assert exit_code == 1 and "events/8.json" in output
    assert (
        "raw_event_docs: 2 rows inserted, 1 files newly refused"
        in run("load-events")[1]
    )
    assert run("export", "--to", str(tmp_path / "too early"))[0] == 1
    exit_code, output = run("follow", "results")
    assert exit_code == 0 and "published: 7 rows inserted" in output
    assert (
        "|14 "
        in run(
            "sql", "SELECT count(*) FROM team_form JOIN stg_matches USING (match_id)"
        )[1]
    )
    assert run("freshness", "--now", "2026-03-10")[0] == 0
    assert run("refresh", "--now", "2026-03-14")[0] == 1

    for match_id in (7, 8):
        (mirror / f"events/{match_id}.json").write_text(
            json.dumps([{"id": "a"}, {"id": "b"}, {"id": "c"}])
        )
    assert (
        run(
            "poll",
            "--lists",
            str(lists_dir),
            "--documents-base",
            str(mirror),
            "--refetch-incomplete",
        )[0]
        == 0
    )
    assert "raw_event_docs: 3 rows inserted" in run("follow", "events")[1]
    assert "raw_event_docs: 1 rows inserted" in run("repair-events")[1]


def test_incremental_runs_skip_processed_files_and_load_early_arriving_events(
    spark, run, tmp_path, monkeypatch
):
    def append_snapshot(*responses: dict) -> None:
        indexed = enumerate(responses, start=100 * landing.version())
        rows = [
            response
            | {"fetch_id": n, "fetched_at": march_timestamp(5), "http_status": 200}
            for n, response in indexed
        ]
        landing.append(spark.createDataFrame(rows, landing.schema), landing.version())

    def spy_on_parser(parse):
        return lambda files: parsed.extend(
            row.fetch_id for row in files.collect()
        ) or parse(files)

    def run_and_get_parsed(*command: str) -> list[int]:
        parsed.clear()
        assert run(*command)[0] == 0
        return sorted(parsed)

    landing = Warehouse(spark, str(tmp_path / "warehouse")).table("landing")
    parsed = []
    parsers = {
        "scan_match_csv": results_load,
        "vet_match_files": events_load,
        "vet_event_files": events_load,
    }
    for name, module in parsers.items():
        monkeypatch.setattr(module, name, spy_on_parser(getattr(module, name)))
    match_list = {"feed": "matches", "competition_id": 1, "season_id": 1}
    append_snapshot(
        {"feed": "results", "season": "2223", "content": FIRST_SEASON_CSV.encode()},
        match_list | {"content": b'[{"match_id": 7}]'},
        {"feed": "events", "match_id": 7, "content": b"[{}]"},
        {"feed": "events", "match_id": 8, "content": b'[{"id": "early"}]'},
    )
    assert (
        run_and_get_parsed("refresh", "--now", "2026-03-06"),
        run_and_get_parsed("load-events"),
    ) == ([0], [1, 2])
    assert (
        run_and_get_parsed("refresh", "--now", "2026-03-06"),
        run_and_get_parsed("load-events"),
    ) == ([], [])
    append_snapshot(
        {"feed": "results", "season": "2324", "content": SECOND_SEASON_CSV.encode()},
        match_list | {"content": b'[{"match_id": 8}]'},
    )
    assert (run_and_get_parsed("load-results"), run_and_get_parsed("load-events")) == (
        [100],
        [3, 101],
    )
    assert "early" in run("sql", "SELECT event_id FROM raw_event_docs")[1]


def test_commands_run_against_existing_history(run, awkward_dir, tmp_path):
    exit_code, output = run("test", "--history", awkward_dir)
    assert exit_code == 1 and "stg_matches.result accepted_values" in output
    for command, expected in [
        (["load-results", "--files", awkward_dir], "raw_matches: "),
        (["follow", "daily-loads"], "2026-03-02"),
        (["follow", "delivery-spells", "--error-days", "30"], "first_loaded_at"),
        (["follow", "scoreboard"], "home_xg"),
        (["update-form"], "added"),
        (["merge-corrections", "--files", awkward_dir], "updated"),
        (["build"], "published"),
        (["build-xg"], "xg_differential: "),
        (["export", "--to", str(tmp_path / "export")], "home_away_splits"),
    ]:
        exit_code, output = run(*command)
        assert exit_code == 0 and expected in output, command


def test_query_command_writes_parquet_output(spark, awkward_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "preview_splits",
                "--data",
                awkward_dir,
                "--output",
                str(tmp_path / "out"),
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10
