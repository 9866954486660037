"""Session configuration, shared scratch storage, and concurrent execution of independent Spark jobs."""

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from touchline.sources.filesystem import TemporaryFolder

# Required for correct results. The JSON feeds occasionally contain duplicate keys; the last value is used.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Performance tuning only, so values set by the cluster take precedence.
DEFAULT_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The feeds compress about 15x, so file size alone is a poor guide to what is safe to broadcast,
    # and even a small file is worth splitting across several tasks.
    "spark.sql.sources.fileCompressionFactor": "15",
    "spark.sql.files.openCostInBytes": str(2**20),
    # Each fetched file is a single value of up to a few MB, and a column batch must stay below 2 GB.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Let a task write to a few partitions without first sorting, and possibly spilling, all of its rows.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scoped_folders")


def build_session(app_name: str = "touchline") -> SparkSession:
    """Start a session for the command line; master and resources come from `spark-submit`."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    spark = configure(builder.getOrCreate())
    # Streaming state has a row per team or match and never expires, so use a disk-backed store on a cluster.
    if not is_single_process(spark) and spark.conf.get(_STATE_STORE, None) is None:
        spark.conf.set(
            _STATE_STORE,
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a running session. The readers call this automatically."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    defaults = dict(DEFAULT_SETTINGS)
    if is_single_process(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def hot_key_rows(spark: SparkSession) -> int:
    """Return the skew threshold: a key with at most this many rows is not worth splitting across tasks."""
    return int(spark.conf.get("spark.touchline.hotKeyRows", "50000"))


def block_rows(spark: SparkSession) -> int:
    """Return the block size for iterative algorithms, which is roughly the number of rows a task holds."""
    return int(spark.conf.get("spark.touchline.blockRows", "500000"))


def bytes_per_commit(spark: SparkSession) -> int:
    """Return the size in bytes above which a load of fetched files is split into multiple commits."""
    return int(spark.conf.get("spark.touchline.bytesPerCommit", str(2**39)))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_single_process(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a single-process session may leave that unset."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_single_process(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(TemporaryFolder(spark, tempfile.gettempdir(), "session").path)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder accessible to all executors. It is deleted when its `scratch_scope` or the application ends."""
    return _new_folder(spark, purpose).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created inside the `with` block or decorated function."""
    folders = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove_now()


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files after each action instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to a scratch folder and read it back.

    Use this for results that are read more than once. It truncates the lineage in a way that survives executor
    loss, and gives Spark accurate size statistics for deciding whether to use a broadcast join.
    `compression` overrides the session's Parquet codec.
    """
    return _write_and_read(df, scratch_folder(df.sparkSession, "step"), compression)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step computation and delete its intermediate data."""
    folder = scratch_folder(spark, "result")
    with scratch_scope():
        return _write_and_read(compute(), folder)


class LoopState:
    """The materialized state of an iterative algorithm, with at most two iterations stored at a time."""

    def __init__(self):
        self._folder = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize and return the next state. The previous state is deleted and can no longer be read."""
        spark = df.sparkSession
        previous_folder = self._folder
        self._folder = _new_folder(spark, "loop")
        materialized = _write_and_read(df, self._folder.path)
        if previous_folder:
            previous_folder.remove_now()
        return materialized


def _new_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    folder = TemporaryFolder(spark, shared_folder(spark), purpose)
    _scoped_folders.get([]).append(folder)
    return folder


def _write_and_read(
    df: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    writer = df.write.option("compression", compression) if compression else df.write
    writer.parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps as concurrent Spark jobs; return their results or raise the first error."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
