"""Run the end-to-end refresh: load files, check freshness, build and test the models, and publish if all checks pass."""

from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.errors import ChecksFailed, StaleSource
from touchline.plans.build import build_candidate
from touchline.plans.results_load import load_results
from touchline.plans.warehouse import OTHER_SCHEMAS, Release, Warehouse
from touchline.quality.audits import with_unreadable_cells
from touchline.quality.declared import quality_report
from touchline.quality.freshness import FreshnessLimits, source_freshness
from touchline.quality.quarantine import without_quarantined
from touchline.session import run_concurrently, scratch_scope
from touchline.sources.tables import read_table

# Run times for the refresh simulation.
SIMULATION_RUN_TIMES = tuple(datetime(2026, 3, day, tzinfo=UTC) for day in (10, 21, 26))


@dataclass(frozen=True)
class RefreshPolicy:
    """Freshness and data quality settings for a refresh.

    With `quarantine`, invalid raw rows are excluded from the marts instead of failing the run. With
    `build_when_stale`, models are still built and tested for a stale source, but never published.
    """

    limits: FreshnessLimits = FreshnessLimits()
    quarantine: bool = False
    build_when_stale: bool = False


@dataclass(frozen=True)
class RefreshResult:
    """The result of one refresh. `marts` holds the built release, published or not, or None if none was built."""

    rows_inserted: int
    freshness: str
    unreadable_cells: int | None = None
    failed_checks: int | None = None
    marts: Release | None = None

    @property
    def outcome(self) -> str:
        if self.freshness == "error":
            return "stale"
        return (
            "rejected" if self.unreadable_cells or self.failed_checks else "published"
        )

    def require_published(self) -> None:
        if self.outcome == "stale":
            raise StaleSource("The raw match table is stale, so nothing was published.")
        if self.outcome == "rejected":
            raise ChecksFailed(
                f"{self.failed_checks} checks failed and {self.unreadable_cells} cells are unreadable; "
                f"the unpublished marts are in {self.marts.folder}."
            )

    def __str__(self) -> str:
        return f"{self.outcome}: {self.rows_inserted} rows inserted, freshness {self.freshness}"


@scratch_scope()
def refresh(
    warehouse: Warehouse,
    files: DataFrame,
    now: datetime,
    policy: RefreshPolicy = RefreshPolicy(),
) -> RefreshResult:
    """Run one refresh and record it in the `refresh_runs` log.

    New raw rows are kept regardless of the outcome. The published marts change only if the source is fresh,
    every cell can be cast to its type and every declared test passes.
    """
    runs = warehouse.table("refresh_runs")
    run_no = runs.version() + 1
    release_no = warehouse.releases.latest()
    load_report, published_counts = run_concurrently(
        warehouse.spark,
        lambda: load_results(warehouse, files),
        lambda: _row_counts(warehouse.published()),
    )
    raw = warehouse.table("raw_matches").read()
    result = RefreshResult(
        load_report.inserted, source_freshness(raw, [now], policy.limits).first().status
    )
    if result.outcome != "stale" or policy.build_when_stale:
        # The raw rows are read and cast once. An Observation could count the unreadable cells in the same pass,
        # but in Spark 4.1 it prevents MLlib models from being used afterwards.
        staged = with_unreadable_cells(
            without_quarantined(raw) if policy.quarantine else raw
        )
        candidate = build_candidate(warehouse, staged, "unreadable_cells")
        failed_checks, unreadable_cells, candidate_counts = run_concurrently(
            warehouse.spark,
            lambda: _run_quality_checks(warehouse, candidate, run_no),
            lambda: _count_unreadable_cells(candidate),
            lambda: _row_counts(candidate),
        )
        result = replace(
            result,
            unreadable_cells=unreadable_cells,
            failed_checks=failed_checks,
            marts=candidate,
        )
        if result.outcome == "published":
            result = replace(result, marts=warehouse.publish(candidate, release_no))
            published_counts = candidate_counts
    runs.append(
        _build_log_entry(warehouse.spark, run_no, now, result, *published_counts),
        run_no - 1,
    )
    return result


def _run_quality_checks(warehouse: Warehouse, candidate: Release, run_no: int) -> int:
    """Test the marts, save the report and return the number of failed checks.

    The fact table substitutes for the staging view, since it has the same rows and all the tested columns.
    """
    models = candidate.read_all()
    reports = warehouse.table("quality_reports")
    report = quality_report({"stg_matches": models["fct_matches"]} | models).selectExpr(
        f"{run_no} AS run_no", "*"
    )
    return len(
        reports.append(report, reports.version()).where("status = 'fail'").collect()
    )


def _count_unreadable_cells(candidate: Release) -> int:
    counts = candidate.spark.read.schema("unreadable_cells int").parquet(
        candidate.path("fct_matches")
    )
    return counts.selectExpr("coalesce(sum(unreadable_cells), 0)").first()[0]


def _row_counts(release: Release | None) -> list[int]:
    return [
        release.read(mart).count() if release else 0
        for mart in ("fct_matches", "dim_teams")
    ]


def _build_log_entry(
    spark: SparkSession,
    run_no: int,
    now: datetime,
    result: RefreshResult,
    match_count: int,
    team_count: int,
) -> DataFrame:
    entry = {
        "run_no": run_no,
        "checked_at": now,
        "rows_inserted": result.rows_inserted,
        "freshness": result.freshness,
        "unreadable_cells": result.unreadable_cells,
        "failed_checks": result.failed_checks,
        "outcome": result.outcome,
        "published_matches": match_count,
        "published_teams": team_count,
    }
    columns = (column.split() for column in OTHER_SCHEMAS["refresh_runs"].split(","))
    return spark.sql(
        "SELECT "
        + ", ".join(f"{data_type}(:{name}) AS {name}" for name, data_type in columns),
        entry,
    )


def gated_refresh_query(
    spark: SparkSession,
    data_dir: str,
    run_times: tuple[datetime, ...] = SIMULATION_RUN_TIMES,
) -> DataFrame:
    """Refresh an initially empty scratch warehouse at each run time and return the log. The last run gets every file."""
    files = read_table(spark, data_dir, "result_files")
    warehouse = Warehouse.scratch(spark)
    for now in run_times[:-1]:
        refresh(warehouse, files.where(F.col("fetched_at") < now), now)
    refresh(warehouse, files, run_times[-1])
    return warehouse.table("refresh_runs").read().drop("checked_at")
