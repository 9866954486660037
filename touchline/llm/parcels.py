"""Shuffle large volumes of small records, each a 64-bit key and a 64-bit value, as arrays instead of rows.

Spark's per-row overhead far exceeds the cost of a 16-byte record, so the records in each input chunk that
belong to the same bucket are packed into a single row.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from touchline.llm.ragged import Ragged, lengths_to_offsets
from touchline.session import shuffle_partitions

PACKED_RECORDS_SCHEMA = "bucket int, kind int, keys array<bigint>, values array<bigint>"
Records = tuple[np.ndarray, np.ndarray]

# Maximum fan-out per chunk, which keeps packed rows large. More buckets require more shuffle stages.
_MOST_WAYS = 4096


@dataclass(frozen=True)
class Route:
    """A multi-stage shuffle plan, defined by the bucket count after each stage. Each count divides the next.

    A record's bucket at every stage depends only on its key, so partitioning is deterministic across task retries.
    """

    buckets: tuple[int, ...]

    @classmethod
    def to_at_least(cls, min_buckets: int) -> "Route":
        bucket_counts = [min(min_buckets, _MOST_WAYS)]
        while bucket_counts[-1] < min_buckets:
            bucket_counts.append(
                bucket_counts[-1]
                * min(math.ceil(min_buckets / bucket_counts[-1]), _MOST_WAYS)
            )
        return cls(tuple(bucket_counts))

    def pack(self, records_by_kind: Mapping[int, Records], stage: int = 0) -> pa.Table:
        """Hash-partition records into packed rows by key. Equal keys share a bucket regardless of record kind."""
        return pa.concat_tables(
            _pack_records(kind, *records, self.buckets[stage])
            for kind, records in records_by_kind.items()
        )

    def deliver(
        self,
        packed: DataFrame,
        process_bucket: Callable[[pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Shuffle the packed rows and call `process_bucket` with all rows of each bucket."""
        max_partitions = max(_MOST_WAYS, shuffle_partitions(packed.sparkSession))
        for stage, num_buckets in enumerate(self.buckets):
            if stage:
                packed = packed.sortWithinPartitions("bucket", "kind").mapInArrow(
                    partial(self._repack, stage), PACKED_RECORDS_SCHEMA
                )
            packed = packed.repartitionById(min(num_buckets, max_partitions), "bucket")
        return packed.groupBy("bucket").applyInArrow(
            lambda table: process_bucket(table), schema
        )

    def _repack(
        self, stage: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = batch["kind"].unique().to_pylist()
            yield from self.pack(
                {kind: unpack_records(batch, kind) for kind in kinds}, stage
            ).to_batches()


def unpack_records(packed: pa.Table | pa.RecordBatch, kind: int) -> Records:
    """Return the keys and values of all records of the given kind."""
    filtered = packed.filter(pc.equal(packed["kind"], kind))
    return (
        pc.list_flatten(filtered["keys"]).to_numpy(),
        pc.list_flatten(filtered["values"]).to_numpy(),
    )


def _pack_records(
    kind: int, keys: np.ndarray, values: np.ndarray, num_buckets: int
) -> pa.Table:
    hashes = (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> 32
    bucket_ids = (hashes.astype(np.uint32) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    # A stable sort preserves runs of equal values, which compress well during the shuffle.
    order = np.argsort(bucket_ids, kind="stable")
    runs = pc.run_end_encode(bucket_ids[order].astype(np.int32))
    offsets = lengths_to_offsets(np.diff(runs.run_ends, prepend=0))
    lists = {
        name: Ragged(column[order], offsets).to_lists()
        for name, column in (("keys", keys), ("values", values))
    }
    return pa.table(
        {
            "bucket": runs.values,
            "kind": np.full(len(runs.values), kind, np.int32),
            **lists,
        }
    )
