"""Select the fetched files to load and split them into commit batches."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.keyed import new_rows_by_key
from touchline.operators.ordered import with_running_total
from touchline.operators.sizing import estimated_bytes
from touchline.plans.warehouse import Warehouse
from touchline.schemas import ARRIVAL_ORDER
from touchline.session import bytes_per_commit, materialize
from touchline.sources.fetch import feed_responses


def split_into_commit_batches(files: DataFrame) -> list[DataFrame]:
    """The files in order of arrival, in pieces of about `spark.touchline.bytesPerCommit`.

    Where the first delivery wins, loading the pieces one after the other gives what one load of all would,
    but a crash late in a long backfill costs only one piece.
    """
    batch_bytes = bytes_per_commit(files.sparkSession)
    if estimated_bytes(files) <= batch_bytes:
        return [files]
    sizes = materialize(
        files.select(*ARRIVAL_ORDER, F.octet_length("body").alias("size")).dropna()
    )
    boundary_files = with_running_total(sizes, ARRIVAL_ORDER, "size", "so_far").where(
        f"so_far % {batch_bytes} < size"
    )
    boundaries = sorted(
        boundary_files.select(F.unix_micros("fetched_at"), "fetch_id").collect()
    )

    def is_at_or_before(micros: int, fetch_id: int) -> Column:
        fetched_at = F.col("fetched_at")
        cutoff = F.timestamp_micros(F.lit(micros))
        is_not_null = F.isnotnull(fetched_at) & F.isnotnull("fetch_id")
        return is_not_null & (
            (fetched_at < cutoff)
            | (fetched_at == cutoff) & (F.col("fetch_id") <= fetch_id)
        )

    boundary_filters = [
        F.lit(False),
        *itertools.starmap(is_at_or_before, boundaries),
        F.lit(True),
    ]
    return [
        files.where(current & ~previous)
        for previous, current in itertools.pairwise(boundary_filters)
    ]


@contextmanager
def unseen_files(warehouse: Warehouse, feed: str, job: str) -> Iterator[DataFrame]:
    """Yield a feed's responses from snapshots that `job` has not processed, and advance the checkpoint on success."""
    landing = warehouse.table("landing")
    checkpoint_dir = f"{warehouse.root}/handled/{job}-{feed}"
    fs = landing.versions.files
    latest_version = landing.version()
    processed_version = max(
        (
            int(path.rsplit("/", 1)[-1])
            for path in fs.matching(f"{checkpoint_dir}/[0-9]*")
        ),
        default=0,
    )
    yield feed_responses(
        landing.read_added(after=processed_version, as_of=latest_version), feed
    )
    fs.make_folder(f"{checkpoint_dir}/{latest_version}")


def pending_event_files(warehouse: Warehouse) -> DataFrame:
    """Return polled event files of any age for stored matches that have no events, excluding previously rejected files.

    Files are selected on request metadata alone, and bodies older than the first selected file are not read.
    A file that arrived before its match was listed is loaded as soon as the match is listed.
    """
    responses = feed_responses(warehouse.table("landing").read(), "events")
    documents, events, rejected = (
        warehouse.table(name).read()
        for name in ("raw_match_docs", "raw_event_docs", "refused_files")
    )
    pending_matches = new_rows_by_key(
        documents.select("match_id"), events, ["match_id"]
    )
    requests = (
        responses.select("fetch_id", "match_id")
        .join(pending_matches, "match_id", "left_semi")
        .select("fetch_id")
    )
    pending_fetch_ids = materialize(
        new_rows_by_key(requests, rejected.where("feed = 'events'"), ["fetch_id"])
    )
    (min_fetch_id,) = pending_fetch_ids.agg(F.min("fetch_id")).first()
    return responses.where(F.col("fetch_id") >= F.lit(min_fetch_id)).join(
        pending_fetch_ids, "fetch_id", "left_semi"
    )
