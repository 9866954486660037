"""Test that loads insert each key once, commit atomically, and are idempotent."""

import json
import re
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import assert_tables_equal, get_executed_plan
from tests.made_up import (
    FIRST_SEASON_CSV,
    SECOND_SEASON_CSV,
    create_df,
    march_timestamp,
    raw_match,
    result_files,
    results_csv,
    write_table,
)
from touchline.models.documents import stg_events
from touchline.models.marts import team_form
from touchline.models.staging import stg_matches
from touchline.operators.keyed import new_rows_by_key
from touchline.plans.corrections import upsert_results
from touchline.plans.events_load import load_events, repair_events
from touchline.plans.form_update import form_table, update_form
from touchline.plans.results_load import load_results
from touchline.plans.warehouse import LoadReport, Warehouse
from touchline.session import run_concurrently
from touchline.sources import store
from touchline.sources.tables import read_table


def stored(warehouse: Warehouse, table_name: str = "raw_matches"):
    """Read a table through a fresh Warehouse instance, as a new process would."""
    return Warehouse(warehouse.spark, warehouse.root).table(table_name).read()


def create_json_files_df(spark, table_name: str, payloads_by_id: dict, day: int = 5):
    key_columns = (
        ["competition_id", "season_id"] if table_name == "match_files" else ["match_id"]
    )
    fetch_metadata = {"fetched_at": march_timestamp(day), "http_status": 200}
    rows = [
        fetch_metadata
        | dict.fromkeys(key_columns, key)
        | {"fetch_id": 100 * day + key, "body": json.dumps(payload)}
        for key, payload in payloads_by_id.items()
    ]
    return create_df(spark, table_name, rows)


def test_load_keeps_first_record_per_key_and_is_idempotent(spark, warehouse):
    failed_fetch_df = create_df(
        spark,
        "result_files",
        [
            (
                1,
                "E1",
                "2324",
                march_timestamp(5),
                206,
                results_csv("E1,1/1/2024,Cut,Off,1,0,H"),
            )
        ],
    )
    files_df = result_files(spark, FIRST_SEASON_CSV, SECOND_SEASON_CSV).union(
        failed_fetch_df
    )
    assert load_results(warehouse, files_df) == LoadReport(
        "raw_matches", inserted=7, refused=1
    )
    assert load_results(warehouse, files_df) == LoadReport(
        "raw_matches", inserted=0, refused=0
    )
    assert [
        row.ftr for row in stored(warehouse).where("date_raw = '19/08/2023'").collect()
    ] == ["D"]
    assert [row[:3] for row in stored(warehouse, "refused_files").collect()] == [
        ("results", 1, "fetch_failed")
    ]


@pytest.mark.parametrize("column", ["season", "fetched_at"])
def test_missing_lineage_in_one_file_aborts_entire_load(spark, warehouse, column):
    files_df = result_files(spark, FIRST_SEASON_CSV, SECOND_SEASON_CSV)
    with pytest.raises(PySparkException, match="required column"):
        load_results(
            warehouse,
            files_df.withColumn(
                column, F.when(F.col("fetch_id") == 500, F.col(column))
            ),
        )
    assert stored(warehouse).count() == 0
    assert load_results(warehouse, files_df).inserted == 7


def test_write_with_stale_version_is_rejected(spark, warehouse):
    table = warehouse.table("raw_matches")
    matches_df = create_df(
        spark, "raw_matches", [raw_match("1/1/2024", "Ash", "Birch")]
    )
    base_version = table.version()
    table.append(matches_df, base_version)
    for write in (table.append, table.replace):
        with pytest.raises(FileExistsError):
            write(matches_df.union(matches_df), base_version)
    assert stored(warehouse).count() == 1


def test_concurrent_loads_do_not_insert_duplicates(spark, warehouse):
    batches = [
        result_files(spark, FIRST_SEASON_CSV),
        result_files(spark, FIRST_SEASON_CSV, SECOND_SEASON_CSV),
    ]
    reports = run_concurrently(
        spark, *[partial(load_results, warehouse, files_df) for files_df in batches]
    )
    assert sum(report.inserted for report in reports) == stored(warehouse).count() == 7


def test_history_path_is_persisted_and_cannot_be_set_later(
    spark, warehouse, awkward_dir, tmp_path
):
    warehouse_with_history = Warehouse(
        spark, str(tmp_path / "adopting"), history=awkward_dir
    )
    assert (
        stored(warehouse_with_history).count()
        == spark.read.parquet(f"{awkward_dir}/raw_matches.parquet").count()
    )
    load_results(warehouse, result_files(spark, FIRST_SEASON_CSV))
    for root, history in [
        (warehouse.root, awkward_dir),
        (warehouse_with_history.root, str(tmp_path)),
    ]:
        with pytest.raises(ValueError, match="history"):
            Warehouse(spark, root, history)
    with pytest.raises(FileNotFoundError):
        Warehouse.scratch(spark, history=str(tmp_path / "mistyped"))


def test_small_load_pushes_date_filter_down_to_existing_key_scan(
    spark, data_root, monkeypatch
):
    warehouse = Warehouse.scratch(spark, history=str(data_root / "sf0.01"))
    existing_row = (
        stored(warehouse)
        .where("hometeam || awayteam RLIKE '^[A-Za-z ]+$' AND date_raw LIKE '%/2020'")
        .first()
    )
    lines = [
        f"{existing_row.div_raw},{existing_row.date_raw},{existing_row.hometeam},{away},9,9,D"
        for away in (existing_row.awayteam, "Newcomer")
    ]
    captured_keys = {}

    def spy_new_rows_by_key(batch, stored_keys, keys):
        captured_keys[keys[0]] = stored_keys
        return new_rows_by_key(batch, stored_keys, keys)

    monkeypatch.setattr(store, "new_rows_by_key", spy_new_rows_by_key)
    assert (
        load_results(warehouse, result_files(spark, results_csv(*lines))).inserted == 1
    )
    assert {row.date_raw for row in captured_keys["div_raw"].collect()} == {
        existing_row.date_raw
    }
    assert re.search(
        r"PushedFilters: .*EqualTo\(date_raw",
        get_executed_plan(captured_keys["div_raw"]),
    )


def test_failed_load_keeps_committed_batches_and_completes_on_retry(
    spark, warehouse, settings
):
    files_df = result_files(
        spark,
        FIRST_SEASON_CSV,
        SECOND_SEASON_CSV,
        SECOND_SEASON_CSV.replace("15:00", "late"),
        results_csv(),
    )
    files_df = files_df.union(
        result_files(spark, results_csv("E0,1/1/2024,Elm,Fir,1,0,H"), day=9)
    )
    baseline_warehouse = Warehouse.scratch(spark)
    assert load_results(baseline_warehouse, files_df).inserted == 8

    settings({"spark.touchline.bytesPerCommit": 250})
    with pytest.raises(PySparkException, match="required column"):
        load_results(
            warehouse,
            files_df.withColumn(
                "season", F.when(F.col("fetch_id") < 900, F.col("season"))
            ),
        )
    assert stored(warehouse).count() == 7
    assert load_results(warehouse, files_df).inserted == 1
    assert_tables_equal(stored(warehouse), stored(baseline_warehouse))


def test_upsert_is_atomic_and_idempotent(spark, warehouse):
    initial_files_df = result_files(
        spark, results_csv("E0,1/1/2024,Ash,Birch,1,0,H", "E0,2/1/2024,Elm,Fir,0,0,D")
    )
    load_results(warehouse, initial_files_df)
    corrections_df = result_files(
        spark,
        results_csv("E0,1/1/2024,Ash,Birch,2,,H", "E0,3/1/2024,Oak,Yew,0,1,A"),
        day=9,
    )
    with pytest.raises(PySparkException):
        upsert_results(
            warehouse, corrections_df.withColumn("season", F.lit(None).cast("string"))
        )
    assert stored(warehouse).count() == 2

    merged_df = upsert_results(warehouse, corrections_df)
    assert sorted(
        map(
            tuple,
            merged_df.select("hometeam", "fthg", "ftag", "merge_action").collect(),
        )
    ) == [
        ("Ash", "2", "0", "updated"),
        ("Elm", "0", "0", "kept"),
        ("Oak", "0", "1", "inserted"),
    ]
    assert_tables_equal(
        upsert_results(warehouse, corrections_df),
        merged_df.withColumn("merge_action", F.lit("kept")),
    )


def test_numbers_beyond_double_range_or_precision_are_stored_verbatim(spark, warehouse):
    numeric_fields = '"type": {"name": 1e999}, "location": [1e400, 1e-400, 0.12345678901234567890123, 12345678901234567890.5]'
    match_json = f'{{"match_id": 1, {numeric_fields}}}'
    event_json = f'{{"id": "a", {numeric_fields}}}'
    match_files_df = create_df(
        spark, "match_files", [(1, 1, 1, march_timestamp(5), 200, f"[{match_json}]")]
    )
    load_events(
        warehouse,
        match_files_df,
        create_df(
            spark, "event_files", [(1, 1, march_timestamp(5), 200, f"[{event_json}]")]
        ),
    )
    assert stored(warehouse, "raw_match_docs").first().match_json == match_json
    assert stored(warehouse, "raw_event_docs").first().event_json == event_json
    assert stg_events(stored(warehouse, "raw_event_docs")).select(
        "event_type", "x", "y"
    ).collect() == [(None, None, 0)]


def test_events_load_once_per_match_and_repair_backfills_missing_events(
    spark, warehouse
):
    match_files_df = create_json_files_df(
        spark,
        "match_files",
        {1: [{"match_id": match_id, "unknown": [1.5]} for match_id in (1, 2, 3, 4)]},
    )
    first_event = {
        "id": "a",
        "unknown": {"text": 'a "quoted"\n\N{GOAT}', "number": 2**70},
    }
    events_by_match = {
        1: [first_event, {"id": "b"}, {"id": "a"}],
        2: [{"id": "a"}],
        3: [],
        4: [{"id": "a"}, {}],
        5: [{"id": "a"}],
    }
    event_files_df = create_json_files_df(spark, "event_files", events_by_match)
    assert [
        (report.inserted, report.refused)
        for report in load_events(warehouse, match_files_df, event_files_df)
    ] == [(4, 0), (3, 1)]
    payloads = {
        row[:2]: json.loads(row.event_json)
        for row in stored(warehouse, "raw_event_docs").collect()
    }
    assert payloads == {
        (1, "a"): first_event,
        (1, "b"): {"id": "b"},
        (2, "a"): {"id": "a"},
    }

    all_event_files_df = event_files_df.union(
        create_json_files_df(
            spark, "event_files", {2: [{"id": "a"}, {"id": "late"}]}, day=9
        )
    )
    assert [
        report.inserted
        for report in load_events(warehouse, match_files_df, all_event_files_df)
    ] == [0, 0]
    assert [
        repair_events(warehouse, all_event_files_df).inserted for _ in range(2)
    ] == [2, 0]


def test_the_stored_form_always_equals_a_full_rebuild(spark, warehouse):
    def update_and_verify_form() -> dict:
        change_counts = dict(
            update_form(warehouse).groupBy("change_type").count().collect()
        )
        assert_tables_equal(
            form_table(warehouse).read(), team_form(stg_matches(stored(warehouse)))
        )
        return change_counts

    historical_lines = [f"E0,1/6/{year},Ash,Birch,1,0,H" for year in range(2010, 2022)]
    load_results(
        warehouse,
        result_files(
            spark, results_csv(*historical_lines, "E0,9/9/2016,Elm,Fir,0,0,D")
        ),
    )
    assert update_and_verify_form() == {"added": 26}

    late_files_df = result_files(
        spark, results_csv("E0,1/9/2015,Ash,Cedar,0,2,A", "E0,TBC,Elm,Oak,1,1,D"), day=9
    )
    load_results(warehouse, late_files_df)
    assert update_and_verify_form() == {"added": 8, "removed": 4}
    load_results(warehouse, late_files_df)
    assert update_and_verify_form() == {}
    assert update_and_verify_form() == {}

    upsert_results(
        warehouse,
        result_files(spark, results_csv("E0,1/6/2021,Ash,Birch,5,0,H"), day=12),
    )
    assert update_and_verify_form() == {"added": 2, "removed": 2}


def test_stored_form_equals_full_rebuild_with_single_bucket(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("touchline.plans.form_update._TEAM_BUCKETS", 1)
    test_the_stored_form_always_equals_a_full_rebuild(spark, warehouse)
