"""Test source freshness checks, warehouse builds and the quality gate for publishing marts."""

from datetime import timedelta

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.compare import run_definition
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
from touchline.errors import ChecksFailed, StaleSource
from touchline.plans import build
from touchline.plans.refresh import (
    SIMULATION_RUN_TIMES,
    RefreshPolicy,
    gated_refresh_query,
    refresh,
)
from touchline.plans.results_load import load_results
from touchline.plans.warehouse import Warehouse
from touchline.quality.freshness import FreshnessLimits, require_fresh, source_freshness
from touchline.schemas import SCHEMAS


def test_freshness_limits_are_inclusive(spark):
    raw = create_df(
        spark,
        "raw_matches",
        [raw_match("1/1/2024", "Ash", "Birch", ingested_at=march_timestamp(2))],
    )
    epsilon = timedelta(microseconds=1)
    check_times = [
        march_timestamp(2) - epsilon,
        march_timestamp(6),
        march_timestamp(6) + epsilon,
        march_timestamp(10),
        march_timestamp(10) + epsilon,
    ]
    results = [
        row[2:]
        for row in source_freshness(raw, check_times).orderBy("checked_at").collect()
    ]
    assert results == [
        (-1, "pass"),
        (345600, "pass"),
        (345600, "warn"),
        (691200, "warn"),
        (691200, "error"),
    ]


def test_require_fresh_raises_only_on_error_status(spark):
    raw = create_df(
        spark,
        "raw_matches",
        [raw_match("1/1/2024", "Ash", "Birch", ingested_at=march_timestamp(2))],
    )
    assert require_fresh(raw, march_timestamp(7)) == "warn"
    assert (
        require_fresh(
            raw,
            march_timestamp(20),
            FreshnessLimits(timedelta(days=30), timedelta(days=60)),
        )
        == "pass"
    )
    for df in (raw, raw.limit(0)):
        with pytest.raises(StaleSource):
            require_fresh(df, march_timestamp(20))


@pytest.mark.parametrize(
    ("line", "unreadable_cells", "failing"),
    [
        ("E0,01/01/2099,Elm,Fir,1,0,X", 0, [("result", "accepted_values")]),
        ("E0,01/01/2099,Elm,Fir,1.0,0,H", 1, []),
    ],
)
def test_invalid_data_is_ingested_without_changing_published_marts(
    spark, warehouse, line, unreadable_cells, failing
):
    valid_run = refresh(
        warehouse,
        result_files(spark, FIRST_SEASON_CSV, SECOND_SEASON_CSV),
        march_timestamp(6),
    )
    valid_run.require_published()

    invalid_run = refresh(
        warehouse, result_files(spark, results_csv(line), day=9), march_timestamp(10)
    )
    assert (
        invalid_run.outcome,
        invalid_run.unreadable_cells,
        invalid_run.failed_checks,
    ) == ("rejected", unreadable_cells, len(failing))
    with pytest.raises(ChecksFailed):
        invalid_run.require_published()
    assert warehouse.published() == valid_run.marts
    assert (
        warehouse.table("raw_matches").read().count(),
        valid_run.marts.read("fct_matches").count(),
    ) == (8, 7)
    report = warehouse.table("quality_reports").read().where("run_no = 2").collect()
    assert len(report) == 19
    assert [
        (row.column_name, row.check_name) for row in report if row.status == "fail"
    ] == failing


def test_quarantine_publishes_valid_rows_and_excludes_invalid_rows(spark, awkward_dir):
    warehouse = Warehouse.scratch(spark, history=awkward_dir)
    result = refresh(
        warehouse,
        result_files(spark),
        march_timestamp(3),
        RefreshPolicy(quarantine=True),
    )
    assert result.outcome == "published"
    staged_count, quarantined_count = (
        run_definition(name, awkward_dir).num_rows
        for name in ("stg_matches", "quarantined_matches")
    )
    assert (
        warehouse.published().read("fct_matches").count()
        == staged_count - quarantined_count
        > 0
    )


def test_stale_source_stops_refresh_before_build(spark, warehouse):
    result = refresh(
        warehouse, result_files(spark, FIRST_SEASON_CSV), march_timestamp(20)
    )
    assert (
        result.outcome,
        result.rows_inserted,
        result.marts,
        warehouse.published(),
    ) == ("stale", 3, None, None)
    with pytest.raises(StaleSource):
        result.require_published()


def test_partial_build_failure_leaves_published_tables_unchanged(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path / "with space"), database="stopped_build")
    load_results(warehouse, result_files(spark, FIRST_SEASON_CSV))
    build.build_warehouse(warehouse)
    load_results(warehouse, result_files(spark, SECOND_SEASON_CSV, day=9))

    def get_row_counts() -> list[int]:
        return [
            spark.table(f"stopped_build.{name}").count()
            for name in ("fct_matches", "team_form")
        ]

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(build, "team_form", lambda fact: 1 / 0)
        build.build_warehouse(warehouse)
    assert get_row_counts() == [3, 6]
    build.build_warehouse(warehouse)
    assert get_row_counts() == [7, 14]
    assert spark.table("stg_matches").count() == 7


def test_refresh_simulation_matches_sql_reference(spark, data_root, tmp_path):
    source_dir = data_root / "sf0.01"
    files = pq.read_table(source_dir / "result_files.parquet")
    for table in SCHEMAS:
        write_table(tmp_path / f"{table}.parquet", table, [])

    expected = []
    previous_count = 0
    published_counts = (0, 0)
    for run_no, now in enumerate(SIMULATION_RUN_TIMES, start=1):
        pq.write_table(
            files.filter(pc.less(files["fetched_at"], now)),
            tmp_path / "result_files.parquet",
        )
        raw = run_definition("ingest_match_results", tmp_path)
        pq.write_table(raw, tmp_path / "raw_matches.parquet")
        age_days = (now - pc.max(raw["ingested_at"]).as_py()) / timedelta(days=1)
        check_result = ("error", None, None, "stale")
        if age_days <= 8:
            statuses = run_definition("quality_report", tmp_path)["status"].to_pylist()
            failures = (
                run_definition("unreadable_values", tmp_path).num_rows,
                statuses.count("fail"),
            )
            check_result = (
                "warn" if age_days > 4 else "pass",
                *failures,
                "rejected" if any(failures) else "published",
            )
            if not any(failures):
                published_counts = (
                    raw.num_rows,
                    run_definition("dim_teams", tmp_path).num_rows,
                )
        expected.append(
            (run_no, raw.num_rows - previous_count, *check_result, *published_counts)
        )
        previous_count = raw.num_rows

    assert [run[5] for run in expected] == ["published", "rejected", "stale"]
    assert (
        sorted(map(tuple, gated_refresh_query(spark, str(source_dir)).collect()))
        == expected
    )
