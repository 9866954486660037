"""The command line. Each command does one job and ends; it exits with 1 if the data fails that job."""

import argparse
import logging
import sys
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.catalog import all_queries
from touchline.errors import DataError
from touchline.models.staging import stg_matches
from touchline.plans.adopt import import_raw_table
from touchline.plans.build import build_expected_goals, build_warehouse
from touchline.plans.catch_up import catch_up
from touchline.plans.corrections import upsert_results
from touchline.plans.events_load import load_events, load_polled_events, repair_events
from touchline.plans.export import export_ordered
from touchline.plans.form_update import update_form
from touchline.plans.intake import unseen_files
from touchline.plans.poll import poll, poll_and_load, require_landed
from touchline.plans.refresh import RefreshPolicy, refresh
from touchline.plans.results_load import load_results
from touchline.plans.warehouse import OTHER_SCHEMAS, Warehouse
from touchline.quality.audits import require_readable
from touchline.quality.declared import (
    quality_report,
    require_passing,
    build_unmaterialized_models,
)
from touchline.quality.freshness import FreshnessLimits, require_fresh
from touchline.schemas import REQUIRED_COLUMNS
from touchline.session import build_session, materialize, scratch_scope
from touchline.sources.database import Database
from touchline.sources.fetch import (
    FetchPolicy,
    feed_responses,
    fetch_report,
    require_complete,
)
from touchline.sources.manifest import FEED_TABLES, LIST_TABLES, configured_requests
from touchline.sources.tables import read_table
from touchline.streaming.landing import stream_event_files, stream_result_files
from touchline.streaming.monitors import follow_daily_loads, stream_delivery_sessions
from touchline.streaming.records import (
    follow_latest_form,
    follow_scoreboard,
    follow_splits,
)

RAW_MATCH_CONSUMERS = {
    "splits": follow_splits,
    "form": follow_latest_form,
    "daily-loads": follow_daily_loads,
}


class Commands:
    """One method per command; its docstring is the command's help."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        if "warehouse" in options:
            self.warehouse = Warehouse(
                spark, options.warehouse, options.history, options.database
            )

    def poll(self) -> None:
        """Fetch the listed result files and match lists, and the events of matches that lack them."""
        responses = poll(
            self.warehouse, *self._polling(), self.options.refetch_incomplete
        )
        fetch_report(responses).groupBy("status").count().show()
        require_complete(responses)

    def poll_and_load(self) -> None:
        """Fetch and land the listed files, then the events of their matches that have none."""
        report = materialize(poll_and_load(self.warehouse, *self._polling()))
        totals = F.count("*").alias("files"), F.sum("rows_inserted").alias(
            "rows_inserted"
        )
        report.groupBy("feed", "status").agg(*totals).orderBy("feed", "status").show()
        require_landed(report)

    def catch_up(self) -> None:
        """Land the files of all three feeds that have no receipt yet, and keep one for each."""
        landing = self.warehouse.table("landing").read()
        responses = (
            self._recorded if self.options.files else partial(feed_responses, landing)
        )
        print(
            *catch_up(self.warehouse, {feed: responses(feed) for feed in FEED_TABLES}),
            sep="\n",
        )

    def load_results(self) -> None:
        """Add the fetched fixtures that are not stored yet."""
        with self._files("results", "load") as files:
            print(load_results(self.warehouse, files))

    def load_events(self) -> None:
        """Add new match documents, then the events of listed matches that have none."""
        if self.options.files:
            print(
                *load_events(
                    self.warehouse, self._recorded("matches"), self._recorded("events")
                ),
                sep="\n",
            )
        else:
            print(*load_polled_events(self.warehouse), sep="\n")

    def repair_events(self) -> None:
        """Add every fetched event that is not stored, even to matches that count as loaded."""
        with self._files("events", "repair") as files:
            print(repair_events(self.warehouse, files))

    def merge_corrections(self) -> None:
        """Merge the latest delivery of every fixture into the raw match table."""
        with self._files("results", "merge") as files:
            upsert_results(self.warehouse, files).groupBy("merge_action").count().show()

    def freshness(self) -> None:
        """Fail if the raw match table has had no new row for too long."""
        print(
            require_fresh(
                self.warehouse.table("raw_matches").read(),
                self.options.now,
                self._limits(),
            )
        )

    def build(self) -> None:
        """Build and publish the four marts without testing them."""
        print(f"published {build_warehouse(self.warehouse).folder}")

    def test(self) -> None:
        """Run the declared data tests on the stored results, and fail on unreadable cells too."""
        raw = self.warehouse.table("raw_matches").read()
        models = build_unmaterialized_models(stg_matches(raw)) | (
            self._published() if self.options.published else {}
        )
        report = materialize(quality_report(models))
        report.orderBy("status", "model", "column_name").show(truncate=False)
        require_passing(report)
        require_readable(raw)

    def refresh(self) -> None:
        """Load results, check freshness, build and test the marts, and publish them if all is well."""
        with self._files("results", "load") as files:
            result = refresh(self.warehouse, files, self.options.now, self._policy())
        print(result)
        result.require_published()

    def update_form(self) -> None:
        """Bring the incrementally kept form table up to date."""
        update_form(self.warehouse).groupBy("change_type").count().show()

    def build_xg(self) -> None:
        """Rebuild the expected-goals mart."""
        print(f"xg_differential: {build_expected_goals(self.warehouse).count()} rows")

    def follow(self) -> None:
        """Run a streaming job over what has arrived since its last run, then end."""
        job = self.options.job
        table = self.warehouse.table
        folder = f"{self.warehouse.root}/streams/{job}"
        if job == "results":
            arriving = feed_responses(table("landing").read_stream(), "results")
            for result in stream_result_files(self.warehouse, arriving, self._policy())[
                -1:
            ]:
                print(result)
                result.require_published()
        elif job == "events":
            arriving = feed_responses(table("landing").read_stream(), "events")
            print(*stream_event_files(self.warehouse, arriving), sep="\n")
        elif job == "scoreboard":
            follow_scoreboard(
                table("raw_event_docs").read_stream(),
                table("raw_match_docs").read(),
                folder,
            ).show()
        elif job == "delivery-spells":
            stream_delivery_sessions(
                table("raw_matches").read_stream(), folder, self._limits()
            ).show()
        else:
            RAW_MATCH_CONSUMERS[job](table("raw_matches").read_stream(), folder).show()

    def export(self) -> None:
        """Write the published form and splits marts as sorted files."""
        export_ordered(self._published(), self.options.to).groupBy(
            "mart"
        ).count().show()

    def publish_db(self) -> None:
        """Copy the published marts to the database named by TOUCHLINE_JDBC_URL or the PG* variables."""
        self._database().replace_all(self._published())

    def import_db(self) -> None:
        """Start a raw table from one in the database named by TOUCHLINE_JDBC_URL or the PG* variables."""
        options = self.options
        rows = import_raw_table(
            self.warehouse,
            options.table,
            self._database(),
            options.source,
            options.split_by,
        )
        print(f"{options.table}: {rows.count()} rows imported")

    def sql(self) -> None:
        """Run an SQL statement over the raw tables, the staging view, the published marts and the logs."""
        self.warehouse.register_views(*REQUIRED_COLUMNS, *OTHER_SCHEMAS)
        self.warehouse.handled_files().createOrReplaceTempView("handled_files")
        self.warehouse.register_marts()
        self.spark.catalog.setCurrentDatabase(self.warehouse.database)
        self._deliver(self.spark.sql(self.options.statement))

    def query(self) -> None:
        """Run one of the ready-made queries over a data folder."""
        self._deliver(all_queries()[self.options.name](self.spark, self.options.data))

    def _polling(self) -> tuple[DataFrame, dict[str, str], datetime, FetchPolicy]:
        """A poll's requests, bases, time and policy."""
        options = self.options
        bases = {
            "results": options.results_base,
            "matches": options.documents_base,
            "events": options.documents_base,
        }
        requests = configured_requests(
            *[read_table(self.spark, options.lists, name) for name in LIST_TABLES]
        )
        given = {feed: base for feed, base in bases.items() if base}
        return (
            requests,
            given,
            options.now,
            FetchPolicy(connections=options.connections),
        )

    def _files(self, feed: str, job: str) -> AbstractContextManager[DataFrame]:
        return (
            nullcontext(self._recorded(feed))
            if self.options.files
            else unseen_files(self.warehouse, feed, job)
        )

    def _recorded(self, feed: str) -> DataFrame:
        return read_table(self.spark, self.options.files, FEED_TABLES[feed])

    def _database(self) -> Database:
        return Database.from_environment() or sys.exit(
            "Name a database with TOUCHLINE_JDBC_URL or the PG* variables."
        )

    def _limits(self) -> FreshnessLimits:
        return FreshnessLimits(self.options.warn_days, self.options.error_days)

    def _policy(self) -> RefreshPolicy:
        return RefreshPolicy(self._limits(), self.options.quarantine)

    def _published(self) -> dict[str, DataFrame]:
        release = self.warehouse.published()
        if release is None:
            raise DataError("No marts have been published yet.")
        return release.read_all()

    def _deliver(self, rows: DataFrame) -> None:
        if self.options.output:
            rows.write.parquet(self.options.output)
        else:
            rows.show(self.options.show, truncate=False)


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)


def _days(text: str) -> timedelta:
    return timedelta(days=float(text))


def build_parser() -> argparse.ArgumentParser:
    shared_options = (argparse.ArgumentParser(add_help=False) for _ in range(7))
    warehouse, sources, files, clock, limits, gate, output = shared_options
    warehouse.add_argument(
        "--warehouse",
        required=True,
        help="the warehouse's folder, shared by all executors",
    )
    warehouse.add_argument(
        "--history",
        help="a data folder whose raw tables are the warehouse's first rows",
    )
    warehouse.add_argument(
        "--database",
        default="touchline",
        help="the catalog database of the published marts",
    )
    sources.add_argument(
        "--lists",
        required=True,
        help="a data folder with the division, season and competition lists",
    )
    sources.add_argument(
        "--results-base", help="address or mirror folder of the result files"
    )
    sources.add_argument(
        "--documents-base",
        help="address or mirror folder of the match lists and event files",
    )
    sources.add_argument(
        "--connections",
        type=int,
        help="most requests at a time; by default one per core",
    )
    files.add_argument(
        "--files",
        help="a data folder of recorded responses, instead of the polled snapshots",
    )
    clock.add_argument(
        "--now",
        type=_instant,
        default=datetime.now(UTC),
        help="ISO time; UTC unless it has a zone",
    )
    limits.add_argument("--warn-days", type=_days, default=FreshnessLimits().warn_after)
    limits.add_argument(
        "--error-days", type=_days, default=FreshnessLimits().error_after
    )
    gate.add_argument(
        "--quarantine",
        action="store_true",
        help="leave faulty rows out of the marts instead of failing",
    )
    output.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output.add_argument(
        "--show", type=int, default=20, help="otherwise, how many rows to print"
    )

    parser = argparse.ArgumentParser(prog="touchline", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(method, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = method.__name__.replace("_", "-")
        command = commands.add_parser(
            name, parents=parents, help=method.__doc__, description=method.__doc__
        )
        command.set_defaults(run=method)
        return command

    polling = add(Commands.poll, warehouse, sources, clock)
    polling.add_argument(
        "--refetch-incomplete",
        action="store_true",
        help="also matches whose events stop short",
    )
    add(Commands.poll_and_load, warehouse, sources, clock)
    add(Commands.catch_up, warehouse, files)
    for loader in (
        Commands.load_results,
        Commands.load_events,
        Commands.repair_events,
        Commands.merge_corrections,
    ):
        add(loader, warehouse, files)
    add(Commands.freshness, warehouse, clock, limits)
    add(Commands.refresh, warehouse, files, clock, limits, gate)
    for job in (
        Commands.build,
        Commands.update_form,
        Commands.build_xg,
        Commands.publish_db,
    ):
        add(job, warehouse)
    testing = add(Commands.test, warehouse)
    testing.add_argument(
        "--published",
        action="store_true",
        help="test the marts as published, not as they would be",
    )
    importing = add(Commands.import_db, warehouse)
    importing.add_argument("table", choices=REQUIRED_COLUMNS)
    importing.add_argument(
        "--source",
        required=True,
        help="the database table, with the same columns in order",
    )
    importing.add_argument(
        "--split-by",
        required=True,
        help="an integer SQL expression that shares out its rows",
    )
    streams = [
        "results",
        "events",
        "scoreboard",
        "delivery-spells",
        *RAW_MATCH_CONSUMERS,
    ]
    add(Commands.follow, warehouse, limits, gate).add_argument("job", choices=streams)
    add(Commands.export, warehouse).add_argument(
        "--to", required=True, help="a new folder"
    )
    add(Commands.sql, warehouse, output).add_argument("statement")
    querying = add(Commands.query, output)
    querying.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    querying.add_argument(
        "--data",
        required=True,
        help="a folder that holds the input tables as <name>.parquet",
    )
    return parser


@scratch_scope()
def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        options.run(Commands(spark or build_session(), options))
    except DataError as failure:
        print(f"failed: {failure}", file=sys.stderr)
        return 1
    return 0
