"""Apply NumPy functions to blocks of rows whose size is bounded regardless of group size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.session import block_rows, materialize, shuffle_partitions


def find_oversized_groups(df: DataFrame, key: str) -> DataFrame | None:
    """Return the `key` and row `count` of each group that exceeds the block size, or None if there are none."""
    oversized = (
        df.groupBy(key).count().where(F.col("count") > block_rows(df.sparkSession))
    )
    return None if oversized.isEmpty() else materialize(oversized)


def map_blocks(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to Arrow tables of complete blocks, where a block is all rows with the same `keys`.

    Small blocks are batched together, and a table ends with the block that reaches `spark.touchline.blockRows`.
    This bounds task memory regardless of how many blocks land in a partition.
    """
    target_rows = block_rows(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_block(batches, target_rows):
            yield from func(table.drop_columns("block_hash")).to_batches()

    hashed = df.withColumn("block_hash", F.xxhash64(*keys))
    partitioned = hashed.repartition(shuffle_partitions(df.sparkSession), "block_hash")
    return partitioned.sortWithinPartitions("block_hash").mapInArrow(
        process_partition, schema
    )


def factorize_rows(*columns: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Encode distinct rows as integers from 0. Return each row's code and a representative row index per code."""
    codes = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        encoded = column.combine_chunks().dictionary_encode(null_encoding="encode")
        combined = pa.array(
            codes * len(encoded.dictionary) + encoded.indices.to_numpy()
        )
        codes = combined.dictionary_encode().indices.to_numpy().astype(np.int64)
    unique_indices = np.zeros(codes.max(initial=-1) + 1, np.int64)
    unique_indices[codes] = np.arange(len(codes))
    return codes, unique_indices


def stack_columns(table: pa.Table, *names: str) -> pa.ChunkedArray:
    """Concatenate columns of the same type into a single array."""
    return pa.chunked_array([chunk for name in names for chunk in table[name].chunks])


def _rebatch_by_block(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    buffered = []
    remaining = target_rows
    boundary_hash = None
    for batch in batches:
        while len(batch) >= remaining:
            hashes = batch["block_hash"].to_numpy()
            boundary_hash = hashes[remaining - 1] if remaining > 0 else boundary_hash
            end = int(np.searchsorted(hashes, boundary_hash, "right"))
            if end == len(batch):
                break
            yield pa.Table.from_batches([*buffered, batch[:end]])
            buffered = []
            remaining = target_rows
            batch = batch[end:]
        buffered.append(batch)
        remaining -= len(batch)
    if remaining < target_rows:
        yield pa.Table.from_batches(buffered)
