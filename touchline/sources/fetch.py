"""Fetch source files on the executors and store their raw bytes as snapshots in a landing folder.

A snapshot is a Parquet folder with one row per request, so polling millions of files does not create
millions of small files.
"""

import http.client
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.errors import FetchFailed
from touchline.operators.ordered import with_row_numbers
from touchline.session import materialize, scratch_scope
from touchline.sources.manifest import FEED_PATHS, PARAMETERS
from touchline.sources.store import Table

_REQUEST_SCHEMA = "feed string, path string, " + ", ".join(
    f"{name} {data_type}" for name, data_type in PARAMETERS.items()
)
_RESPONSE_SCHEMA = "http_status int, error string, content binary"
SNAPSHOT_SCHEMA = (
    f"{_REQUEST_SCHEMA}, fetch_id bigint, fetched_at timestamp, {_RESPONSE_SCHEMA}"
)

# Retryable HTTP statuses in addition to 500 and above: request timeout and rate limit.
_TRANSIENT_STATUSES = {408, 429}
# A Python worker holds several copies of a batch in memory at once, so batches are limited by size, not row count.
BYTES_PER_BATCH = 2 * 2**20
# A fetch id holds the snapshot version in its high bits and the request's row number in this many low bits.
_REQUEST_BITS = 45


@dataclass(frozen=True)
class FetchPolicy:
    """Timeout, retry and concurrency settings for a source. `connections` defaults to the cluster's core count."""

    timeout_seconds: float = 30
    retries: int = 2
    retry_delay_seconds: float = 30
    connections: int | None = None


@scratch_scope()
def fetch_sources(
    landing: Table,
    manifest: DataFrame,
    bases: Mapping[str, str],
    now: datetime,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Fetch every manifest path relative to its feed's base, and store the responses as a new snapshot.

    A base is an http(s) URL or a mirror folder (a path, or a URI such as file://, hdfs:// or s3://).
    A failed request produces a row with an `error` and no `content`; `require_complete` raises on such rows.
    Fetch ids follow the manifest's `list_order`, so arrival order is deterministic on any cluster.
    """
    spark = manifest.sparkSession
    bases = {
        feed: base if ":" in base else os.path.abspath(base)
        for feed, base in bases.items()
    }
    version = landing.version()
    manifest_entries = materialize(
        manifest.select("feed", "path", *PARAMETERS, "list_order")
    )
    requests = (
        with_row_numbers(manifest_entries, ["feed", "list_order", "path"])
        .withColumns(
            {
                "fetch_id": F.col("row_no") + ((version + 1) << _REQUEST_BITS),
                "fetched_at": F.lit(now),
            }
        )
        .drop("list_order", "row_no")
        .repartition(
            policy.connections or spark.sparkContext.defaultParallelism, "fetch_id"
        )
        .sortWithinPartitions("fetch_id")
    )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            response_fields = [
                ("http_status", pa.int32()),
                ("error", pa.string()),
                ("content", pa.binary()),
            ]
            schema = pa.schema([*batch.schema, *response_fields])
            rows, batch_bytes = [], 0
            for response in fetch_files(batch.to_pylist(), bases, policy):
                rows.append(response)
                batch_bytes += len(response.get("content", b""))
                if batch_bytes >= BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, batch_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return landing.append(
        requests.mapInArrow(fetch_partition, SNAPSHOT_SCHEMA), version
    )


def fetch_files(
    requests: list[dict], bases: Mapping[str, str], policy: FetchPolicy
) -> Iterator[dict]:
    """Yield each request merged with its response. Transient failures are retried together, with one delay per round."""
    readers = {
        feed: _make_reader(base, policy.timeout_seconds) for feed, base in bases.items()
    }
    for retries_left in range(policy.retries, -1, -1):
        retry_queue = []
        for request in requests:
            response = _fetch_path(readers[request["feed"]], request["path"])
            status = response["http_status"]
            if retries_left and (
                status is None or status >= 500 or status in _TRANSIENT_STATUSES
            ):
                retry_queue.append(request)
            else:
                yield request | response
        if retry_queue:
            time.sleep(policy.retry_delay_seconds)
        requests = retry_queue


def _fetch_path(reader: Callable[[str], bytes], path: str) -> dict:
    try:
        return {"http_status": 200, "content": reader(escape_path(path))}
    except urllib.error.HTTPError as error:
        return {"http_status": error.code, "error": str(error)}
    except FileNotFoundError:
        return {"http_status": 404, "error": "no such file"}
    except (OSError, http.client.HTTPException) as error:
        return {"http_status": None, "error": repr(error)}


def escape_path(path: str) -> str:
    """Percent-encode a path to prevent path traversal outside the base. Mirrors use the same encoded names."""
    parts = (urllib.parse.quote(part, safe="") for part in path.split("/"))
    return "/".join(
        part if part.strip(".") else part.replace(".", "%2E") for part in parts
    )


def _make_reader(base: str, timeout_seconds: float) -> Callable[[str], bytes]:
    """Return a function that reads an escaped path relative to the base."""

    def read_http(path: str) -> bytes:
        with urllib.request.urlopen(
            f"{base.rstrip('/')}/{path}", timeout=timeout_seconds
        ) as response:
            if response.status != 200:
                raise urllib.error.HTTPError(
                    response.url,
                    response.status,
                    "not a whole file",
                    response.headers,
                    None,
                )
            return response.read()

    if base.startswith(("http://", "https://")):
        return read_http
    filesystem, base_path = pyarrow.fs.FileSystem.from_uri(base)

    def read_mirror(path: str) -> bytes:
        with filesystem.open_input_stream(
            f"{base_path}/{path}", compression=None
        ) as stream:
            return stream.read()

    return read_mirror


def fetch_report(snapshot: DataFrame) -> DataFrame:
    """Return the fetch status, size in bytes and MD5 checksum for each path."""
    return snapshot.selectExpr(
        "path",
        "if(content IS NULL, 'missing', 'fetched') AS status",
        "cast(octet_length(content) AS bigint) AS byte_count",
        "md5(content) AS body_md5",
    )


def require_complete(snapshot: DataFrame) -> None:
    """Raise `FetchFailed` if any request in the snapshot failed."""
    failures = snapshot.where("error IS NOT NULL")
    failure_count, sample_error = failures.selectExpr(
        "count(*)", "min(concat(path, ': ', error))"
    ).first()
    if failure_count:
        raise FetchFailed(
            f"{failure_count} files could not be fetched, such as {sample_error}"
        )


def feed_responses(snapshots: DataFrame, feed: str) -> DataFrame:
    """Return one feed's responses in the loaders' input schema. `body` is null if the file is not valid UTF-8."""
    return snapshots.where(F.col("feed") == feed).selectExpr(
        "fetch_id",
        *FEED_PATHS[feed][1:],
        "fetched_at",
        "http_status",
        "try_validate_utf8(cast(content AS string)) AS body",
    )
