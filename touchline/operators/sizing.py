"""Estimate input sizes and detect skewed keys so that work can be partitioned by data volume."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.session import hot_key_rows, shuffle_partitions

# Compared against Spark's size estimate, which is in uncompressed bytes.
_SMALL_INPUT_BYTES_PER_CORE = 32 * 2**20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes without triggering a Spark job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_if_small(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition across all cores if the input is too small for its scan to use them all.

    Compressed payloads take far longer to parse than to read. Large inputs are returned unchanged because
    the cost of shuffling their payloads would outweigh the gain.
    """
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *keys)
        if estimated_bytes(df) < num_cores * _SMALL_INPUT_BYTES_PER_CORE
        else df
    )


def hot_keys(df: DataFrame, key: str) -> list:
    """Return the values of `key` with more rows than both the hot-key threshold and the average shuffle partition.

    There are always fewer such values than shuffle partitions, regardless of input size.
    """
    spark = df.sparkSession
    num_partitions = shuffle_partitions(spark)
    key_counts = df.groupBy(key).count().where(F.col("count") > hot_key_rows(spark))
    top_keys = key_counts.orderBy(F.desc("count")).limit(num_partitions).collect()
    avg_partition_rows = df.count() / num_partitions if top_keys else 0
    return [value for value, row_count in top_keys if row_count > avg_partition_rows]


def is_hot(df: DataFrame, key: str) -> Column | None:
    """Return a predicate that matches the `hot_keys` of `df`, or None if there are none."""
    hot_values = hot_keys(df, key)
    non_null_values = [value for value in hot_values if value is not None]
    return (
        F.when(F.isnull(key), None in hot_values).otherwise(
            F.col(key).isin(non_null_values)
        )
        if hot_values
        else None
    )
