"""Versioned Parquet tables with atomic writes.

Spark's built-in append and overwrite can leave partial output. Here each write goes to a staging folder and is
committed by renaming it to the table's next version folder. Committed files are never modified or deleted, so
concurrent readers are unaffected. Like Structured Streaming checkpoints, this requires an atomic rename.
"""

import json
import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.checks import enforce_required
from touchline.operators.keyed import is_one_of, new_rows_by_key
from touchline.operators.sizing import estimated_bytes
from touchline.session import materialize, run_concurrently
from touchline.sources.filesystem import FileSystem

# A version's subfolder names record the write mode: append (ADDED), partition overwrite (REVISED) or
# full overwrite (FULL).
ADDED = "added"
REVISED = "revised"
FULL = "full"
_VERSION_KINDS = (FULL, REVISED, ADDED)
# Subfolder for the audit records that a writer commits alongside appended rows.
_RECEIPTS = "receipts"

_MAX_INSERT_ATTEMPTS = 3
# Above these limits, partition filtering costs more than it saves, so the whole table is read or rewritten.
_MAX_LISTED_PARTITIONS = 10_000
_MAX_REVISIONS = 64

_FILE_VERSION = "cast(substring_index(substring_index(_metadata.file_path, '/', -3), '/', 1) AS int)"

Transform = Callable[[DataFrame], DataFrame]


def get_last_rewrite_version(stream: DataFrame) -> int:
    """Return the last rewrite version that `Table.read_stream` recorded in the schema metadata, or 0 if absent."""
    return max(field.metadata.get("edition", 0) for field in stream.schema)


class Versions:
    """List, stage and commit the numbered version subfolders of a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = str(folder).rstrip("/")
        self.files = FileSystem(spark, self.folder)

    def latest(self, *kinds: str) -> int:
        """Return the latest version number, optionally restricted to `kinds`, or 0 if there is none."""
        return max(
            (
                number
                for number, kind in self._listing()
                if kind in (kinds or _VERSION_KINDS)
            ),
            default=0,
        )

    def current(self, after: int = 0, as_of: int | None = None) -> list[str]:
        """List the folders of snapshot `as_of` (default: latest), oldest first, excluding versions up to `after`."""
        folders = []
        for number, kind in self._listing():
            if as_of is not None and number > as_of:
                break
            if kind == FULL:
                folders.clear()
            if number > after:
                folders.append(f"{self._numbered(number)}/{kind}")
        return folders

    def stage(self, kind: str) -> str:
        """Return a unique staging path that is hidden from readers."""
        return f"{self.folder}/_staged-{uuid.uuid4().hex}/{kind}"

    def commit(self, staging_path: str, number: int) -> str:
        """Commit staged data as version `number` and return its path. Raise FileExistsError on a write conflict."""
        if self.latest() >= number:
            raise FileExistsError(
                f"{self.folder} changed while this job was writing to it; run the job again"
            )
        staging_root, kind = staging_path.rsplit("/", 1)
        self.files.move_folder(staging_root, self._numbered(number))
        return f"{self._numbered(number)}/{kind}"

    def _listing(self) -> list[tuple[int, str]]:
        path_parts = (
            path.split("/")[-2:]
            for path in self.files.matching(f"{self.folder}/[0-9]*/*")
        )
        listing = [
            (int(number), name) for number, name in path_parts if name in _VERSION_KINDS
        ]
        return sorted(
            listing, key=lambda entry: (entry[0], _VERSION_KINDS.index(entry[1]))
        )

    def _numbered(self, number: int) -> str:
        return f"{self.folder}/{number:08d}"


class Table:
    """A versioned table in `folder`, created empty if it does not exist.

    `history` is an optional Parquet path that provides the table's initial rows. It is read in place
    and never modified, so adopting a large existing table requires no copy.

    Writes use optimistic concurrency control: writers pass the `version()` they read, and the commit fails if
    the table has changed since. This prevents concurrent loads from inserting duplicate keys.

    `partition` is a key column with low cardinality per batch, such as a date. Files are sorted by it to enable
    Parquet data skipping without a folder per value. Each value is also the unit of a partition overwrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        required: Sequence[str] = (),
        history: str | None = None,
        partition: str | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.required = required
        self.history = history
        self.partition = partition
        self.versions = Versions(spark, folder)
        self.versions.files.make_folder(self.versions.folder)

    def version(self) -> int:
        return self.versions.latest()

    def edition(self) -> int:
        """Return the last version that rewrote existing rows. Data derived from earlier versions is stale."""
        return self.versions.latest(FULL, REVISED)

    def read(self, schema: str | None = None, as_of: int | None = None) -> DataFrame:
        """Read a snapshot at version `as_of` (default: latest). Later writes do not affect the result."""
        folders = self.versions.current(as_of=as_of)
        if any(folder.endswith(REVISED) for folder in folders):
            return self.read_with_versions(
                schema, _parse_version_number(folders[-1])
            ).drop("version")
        return self._scan([*self._history_below(folders), *folders], schema)

    def read_with_versions(
        self, schema: str | None = None, as_of: int | None = None
    ) -> DataFrame:
        """Read a snapshot with the `version` that wrote each row. Rows from `history` have version 0."""
        folders = self.versions.current(as_of=as_of)
        history = [self._scan([path], schema) for path in self._history_below(folders)]
        return self._in_force(self._scan(folders, schema), history, folders)

    def read_added(self, after: int, as_of: int) -> DataFrame:
        """Read the rows appended between versions `after` (exclusive) and `as_of` (inclusive)."""
        return self._scan(
            [
                folder
                for folder in self.versions.current(after, as_of)
                if folder.endswith(ADDED)
            ]
        )

    def read_receipts(self, schema: str) -> DataFrame:
        """Read the audit records committed with the appends."""
        return self._scan(
            self.versions.files.matching(f"{self.versions.folder}/[0-9]*/{_RECEIPTS}"),
            schema,
        )

    def read_stream(self) -> DataFrame:
        """Stream the current snapshot and all later appends, emitting each row once.

        A stream cannot retract rows, so its schema metadata records the table's last rewrite version. Stateful
        consumers must reset their state when `get_last_rewrite_version` changes for the stream.
        """

        def read_parquet_stream(pattern: str) -> DataFrame:
            return self.spark.readStream.schema(self.schema).parquet(pattern)

        folders = self.versions.current()
        rewrites = [folder for folder in folders if not folder.endswith(ADDED)]
        patterns = [
            f"[0-9]*/{ADDED}",
            *(folder.removeprefix(f"{self.versions.folder}/") for folder in rewrites),
        ]
        # The file stream source accepts a single file only as a glob pattern.
        history = [
            read_parquet_stream("{}/{{{}}}".format(*path.rsplit("/", 1)))
            for path in self._history_below(folders)
        ]
        df = self._in_force(
            read_parquet_stream(f"{self.versions.folder}/{{{','.join(patterns)}}}"),
            history,
            folders,
        )
        last_rewrite_version = max(map(_parse_version_number, rewrites), default=0)
        return df.drop("version").withMetadata(
            df.columns[0], {"edition": last_rewrite_version}
        )

    def partitions_of(self, df: DataFrame) -> list | None:
        """Return the distinct non-null partition values in `df`, or None if there are too many to list."""
        rows = (
            df.select(self.partition)
            .dropna()
            .distinct()
            .limit(_MAX_LISTED_PARTITIONS + 1)
            .collect()
        )
        return (
            sorted(value for (value,) in rows)
            if len(rows) <= _MAX_LISTED_PARTITIONS
            else None
        )

    def is_in(self, partitions: list | None) -> Column:
        """Build a partition filter from the result of `partitions_of`. None matches every row."""
        return (
            F.lit(True) if partitions is None else is_one_of(self.partition, partitions)
        )

    def append(
        self, df: DataFrame, base_version: int, audit: Transform | None = None
    ) -> DataFrame:
        """Append `df` atomically and return the committed rows.

        `audit` builds audit records from the written rows. Both share one commit, so they stay consistent on a crash.
        """
        staged = self.versions.stage(ADDED)
        self._write(df, staged)
        if audit:
            audit(self._scan([staged], df.schema.toDDL())).write.parquet(
                staged.removesuffix(ADDED) + _RECEIPTS
            )
        return self._scan([self.versions.commit(staged, base_version + 1)])

    def insert_missing(
        self,
        df: DataFrame,
        keys: Sequence[str],
        expand: Transform | None = None,
        audit: Transform | None = None,
    ) -> DataFrame:
        """Append rows with new keys, applying `expand` to them if given, and return the inserted rows.

        On a write conflict, retry against the latest snapshot. If the existing keys are estimated to be larger
        than the whole batch, only the keys in the batch's partitions are read.
        """
        for attempts_left in reversed(range(_MAX_INSERT_ATTEMPTS)):
            version = self.version()
            existing_keys = self.read(as_of=version).select(*keys)
            if (
                self.partition
                and not expand
                and estimated_bytes(existing_keys) > estimated_bytes(df)
            ):
                df = materialize(df)
                existing_keys = existing_keys.where(self.is_in(self.partitions_of(df)))
            new_rows = new_rows_by_key(df, existing_keys, keys).selectExpr(*df.columns)
            try:
                return self.append(
                    expand(new_rows) if expand else new_rows, version, audit
                )
            except FileExistsError:
                if not attempts_left:
                    raise

    def revise(
        self,
        partitions: list | None,
        change: Transform,
        added: DataFrame,
        base_version: int,
    ) -> None:
        """Rewrite `partitions` by applying `change`, and append `added`, in a single commit.

        Other rows remain in their existing files. The whole table is periodically compacted instead,
        which limits the number of partition overwrites that readers must resolve.
        """
        if (
            partitions
            and sum(folder.endswith(REVISED) for folder in self.versions.current())
            >= _MAX_REVISIONS
        ):
            partitions = None
        staged = self.versions.stage(ADDED)
        rewrite_path = staged.removesuffix(ADDED) + (
            FULL if partitions is None else REVISED
        )
        writes = [lambda: self._write(added, staged)]
        if partitions != []:
            updated_rows = change(
                self.read(as_of=base_version).where(self.is_in(partitions))
            )
            writes.append(lambda: self._write(updated_rows, rewrite_path))
        if partitions:
            self.versions.files.write_note(
                f"{rewrite_path}.json", json.dumps(partitions)
            )
        run_concurrently(self.spark, *writes)
        self.versions.commit(staged, base_version + 1)

    def replace(self, df: DataFrame, base_version: int) -> None:
        """Overwrite the table atomically. Readers see the previous version until the commit succeeds."""
        staged = self.versions.stage(FULL)
        self._write(df, staged)
        self.versions.commit(staged, base_version + 1)

    def _write(self, df: DataFrame, path: str) -> None:
        df = enforce_required(df, self.required)
        (
            df.sortWithinPartitions(self.partition) if self.partition else df
        ).write.parquet(path)

    def _scan(self, folders: list[str], schema: str | None = None) -> DataFrame:
        return self.spark.read.schema(schema or self.schema).parquet(*folders)

    def _history_below(self, folders: list[str]) -> list[str]:
        return (
            [self.history]
            if self.history and not (folders and folders[0].endswith(FULL))
            else []
        )

    def _in_force(
        self, written: DataFrame, history: list[DataFrame], folders: list[str]
    ) -> DataFrame:
        """Add a `version` column and filter out rows superseded by an overwrite in `folders`."""
        df = written.withColumn("version", F.expr(_FILE_VERSION))
        for history_df in history:
            df = df.unionByName(history_df.withColumn("version", F.lit(0)))
        for folder in (folder for folder in folders if not folder.endswith(ADDED)):
            is_full_overwrite = folder.endswith(FULL)
            partitions = (
                None
                if is_full_overwrite
                else json.loads(self.versions.files.read_note(f"{folder}.json"))
            )
            df = df.where(
                (F.col("version") >= _parse_version_number(folder))
                | ~self.is_in(partitions)
            )
        return df


def _parse_version_number(folder: str) -> int:
    return int(folder.split("/")[-2])


class PartitionedTable:
    """A table partitioned into folders by an integer expression, with dynamic partition overwrite."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, partition: Column
    ):
        self.spark = spark
        self.schema = schema
        self.partition = partition
        self.versions = Versions(spark, folder)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the latest version of the given partitions (default: all)."""
        latest_paths = {
            int(path.rsplit("=", 1)[-1]): path
            for folder in self.versions.current()
            for path in self.versions.files.matching(f"{folder}/part=*")
        }
        paths = [
            path
            for part, path in latest_paths.items()
            if partitions is None or part in partitions
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def write(self, df: DataFrame, number: int, whole: bool) -> None:
        """Commit version `number`, overwriting the entire table if `whole`, otherwise only the partitions in `df`."""
        staged = self.versions.stage(FULL if whole else ADDED)
        df.withColumn("part", self.partition).write.partitionBy("part").option(
            "compression", "zstd"
        ).parquet(staged)
        self.versions.commit(staged, number)
