"""Poll the sources: fetch the configured files, then the event files of every match that has no stored events."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.errors import FetchFailed
from touchline.operators.keyed import first_row_per_key, new_rows_by_key
from touchline.plans.catch_up import LoadRun
from touchline.plans.warehouse import Warehouse
from touchline.quality.gaps import incomplete_matches
from touchline.sources.fetch import FetchPolicy, feed_responses, fetch_sources
from touchline.sources.json_files import listed_matches, vet_match_files
from touchline.sources.manifest import event_requests, build_requests


def poll(
    warehouse: Warehouse,
    requests: DataFrame,
    base_urls: Mapping[str, str],
    now: datetime,
    policy: FetchPolicy = FetchPolicy(),
    refetch_incomplete: bool = False,
) -> DataFrame:
    """Fetch into the warehouse's `landing` table and return this poll's responses.

    `requests` are the configured result files and match lists; a feed without a base URL is skipped. Event
    files are requested afterwards, so that matches first listed in this poll are included. With
    `refetch_incomplete`, matches with incomplete stored events are also refetched for `repair_events`.
    """
    landing = warehouse.table("landing")
    snapshot = fetch_sources(
        landing, requests.where(F.col("feed").isin(*base_urls)), base_urls, now, policy
    )
    if "events" not in base_urls:
        return snapshot
    listed_ids = listed_matches(
        vet_match_files(feed_responses(snapshot, "matches"))
    ).select("match_id")
    known_ids = (
        warehouse.table("raw_match_docs")
        .read()
        .select("match_id")
        .union(listed_ids)
        .distinct()
    )
    stored_events = warehouse.table("raw_event_docs").read()
    pending_requests = event_requests(known_ids, stored_events)
    if refetch_incomplete:
        pending_requests = pending_requests.union(
            build_requests("events", incomplete_matches(stored_events))
        )
    return snapshot.union(
        fetch_sources(landing, pending_requests, base_urls, now, policy)
    )


def poll_and_load(
    warehouse: Warehouse,
    requests: DataFrame,
    base_urls: Mapping[str, str],
    now: datetime,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Fetch and load the configured files, then the events of the listed matches that have no stored events.

    Request order determines which delivery counts as first, and a failed request does not block the others. Files
    that an interrupted poll fetched but did not load are loaded too. Returns one row per request: its `feed`,
    1-based `request_no`, `path`, `status` ('missing', 'unusable' or 'landed') and `rows_inserted`.
    """
    landing = warehouse.table("landing")
    with LoadRun(warehouse) as run:

        def fetch_and_load(feed_requests: DataFrame, *feeds: str) -> DataFrame:
            snapshot = fetch_sources(
                landing,
                feed_requests.where(F.col("feed").isin(*base_urls)),
                base_urls,
                now,
                policy,
            )
            for feed in feeds:
                run.handle(feed, feed_responses(landing.read(), feed))
            return snapshot

        initial_responses = fetch_and_load(requests, "results", "matches")
        event_responses = fetch_and_load(
            _listed_event_requests(warehouse, initial_responses), "events"
        )
    return _request_report(
        initial_responses.union(event_responses), warehouse.handled_files()
    )


def require_landed(report: DataFrame) -> None:
    """Raise `FetchFailed` if `poll_and_load` reported a file as missing or unusable."""
    failures = report.where("status != 'landed'")
    count, example = failures.selectExpr(
        "count(*)", "min(concat(path, ': ', status))"
    ).first()
    if count:
        raise FetchFailed(f"{count} files could not be landed, such as {example}")


def _listed_event_requests(warehouse: Warehouse, snapshot: DataFrame) -> DataFrame:
    """Build event file requests, in listing order, for the snapshot's listed matches that have no stored events."""
    match_lists = warehouse.handled_files("matches").join(
        snapshot, "fetch_id", "left_semi"
    )
    listings = match_lists.select(
        "fetch_id", F.posexplode("listed").alias("position", "match_id")
    )
    first_listings = first_row_per_key(listings, ["match_id"], ["fetch_id", "position"])
    pending_matches = new_rows_by_key(
        first_listings, warehouse.table("raw_event_docs").read(), ["match_id"]
    )
    return build_requests("events", pending_matches, "fetch_id", "position")


def _request_report(responses: DataFrame, receipts: DataFrame) -> DataFrame:
    """Build the status report, with one row per request.

    Each feed's fetch ids are contiguous within a poll, so `request_no` is an offset from the feed's minimum id.
    """
    first_id = F.lit(None).cast("bigint")
    for feed, min_fetch_id in (
        responses.groupBy("feed").agg(F.min("fetch_id")).collect()
    ):
        first_id = F.when(F.col("feed") == feed, min_fetch_id).otherwise(first_id)
    return responses.join(receipts, ["feed", "fetch_id"]).select(
        "feed",
        (F.col("fetch_id") - first_id + 1).alias("request_no"),
        "path",
        F.expr(
            "if(error IS NOT NULL, 'missing', if(reason IS NOT NULL, 'unusable', 'landed')) AS status"
        ),
        "rows_inserted",
    )
