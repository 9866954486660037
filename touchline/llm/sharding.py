"""Range-partition records into size-balanced shards using sampled splitters and only DataFrame functions.

Splitters divide the sorted records into many small ranges, and each shard gets a contiguous run of them. Sampling
only needs to keep the ranges small, since shards are balanced on exact range sizes. The amount of data collected
to the driver depends on the number of ranges, not on the number of records.
"""

import bisect
import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.expressions import count_below, let, literal_array, uniform_draw
from touchline.llm.tables import read_corpus_table, unique_column_name
from touchline.session import materialize, scratch_scope, shuffle_partitions

_RANGES_PER_SHARD = 128
_SAMPLES_PER_RANGE = 16
# Each pass leaves about one range in a thousand oversized, so this limit should never be reached.
_MAX_PASSES = 30
# Tiebreakers are hashes between 0 and this value.
_MAX_TIEBREAKER = 2**63 - 1


class _Position(NamedTuple):
    """A position in the record sort order. As a splitter, it is the inclusive upper bound of its range."""

    key: int | str | None
    tie: int

    def order(self) -> tuple:
        return self.key is not None, self.key, self.tie


def assign_shards(
    df: DataFrame,
    key: Column,
    size: Column,
    num_shards: int,
    id_column: str = "doc_id",
    tolerance: float = 0.02,
) -> DataFrame:
    """Add a zero-based `shard` and `slot`, the record's consecutive zero-based index within its shard.

    Shards and slots are ordered by `key`, an integer or a string; pass a hash to shuffle the records.
    Records with the same key stay in one shard if that shifts a boundary by at most `tolerance` times the target
    shard size. Larger key groups are split by a hash of the id, so the result is independent of input order.

    Null keys sort first, and a size that is null or below 1 counts as 1. Records with the same key and id (including
    nulls) stay together unless they also exceed the tolerance, in which case surrogate ids based on row order are used.
    Records are never split, so a very large one can leave other shards small or empty. Existing `shard`
    and `slot` columns are replaced, and empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    num_tasks = shuffle_partitions(df.sparkSession)
    position = F.struct(
        key.alias("key"), F.shiftrightunsigned(F.xxhash64(id_column), 1).alias("tie")
    )
    sized = df.select(
        position.alias("position"),
        F.greatest(size.cast("bigint"), F.lit(1)).alias("size"),
    )
    position_type = sized.schema["position"].dataType.simpleString()
    with scratch_scope():
        records = materialize(
            sized.groupBy("position").agg(
                F.sum("size").alias("size"), F.count("*").alias("rows")
            )
        )
        splitters, ranges = _split_ranges(
            records, max(_RANGES_PER_SHARD * num_shards, 4 * num_tasks), position_type
        )
    max_deviation = tolerance * sum(part.size for part in ranges) / num_shards
    if any(
        part.first == part.last and part.rows > 1 and part.size > max_deviation
        for part in ranges
    ):
        # Materialize the surrogate ids so that they are stable across task retries.
        row_id_column = unique_column_name(df, "serial")
        numbered = materialize(
            df.withColumn(row_id_column, F.monotonically_increasing_id())
        )
        return assign_shards(
            numbered, key, size, num_shards, row_id_column, tolerance
        ).drop(row_id_column)

    placements = [None] * (len(splitters) + 1)
    for shard, (start, stop) in enumerate(
        itertools.pairwise(_shard_boundaries(ranges, num_shards, tolerance))
    ):
        slot_offset = 0
        for index, part in enumerate(ranges[start:stop], start):
            placements[part.number] = {
                "shard": shard,
                "slot": slot_offset,
                "task": index * num_tasks // len(ranges),
            }
            slot_offset += part.rows
    placement_lookup = literal_array(
        placements, "struct<shard: int, slot: bigint, task: int>"
    )

    position_column, placement_column, task_column = (
        unique_column_name(df, prefix) for prefix in ("position", "home", "task")
    )
    assigned = df.withColumn(position_column, position)
    assigned = assigned.withColumn(
        placement_column,
        placement_lookup[
            _range_index(F.col(position_column), splitters, position_type)
        ],
    )
    # Send adjacent ranges to the same task so that output across tasks is in slot order.
    partitioned = assigned.withColumn(
        task_column, F.col(placement_column).task
    ).repartitionById(num_tasks, task_column)
    index_in_range = (
        F.row_number().over(
            Window.partitionBy(task_column, placement_column).orderBy(position_column)
        )
        - 1
    )
    return partitioned.withColumns(
        {
            "shard": F.col(placement_column).shard,
            "slot": F.col(placement_column).slot + index_in_range,
        }
    ).drop(position_column, placement_column, task_column)


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write `assign_shards` output to a new directory. File names in each `shard=<n>` partition sort in slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _split_ranges(
    records: DataFrame, target_ranges: int, position_type: str
) -> tuple[list[_Position], list[Row]]:
    """Starting from one range, split ranges until each is at most twice the target size or is indivisible."""
    splitters = []
    for seed in range(_MAX_PASSES):
        bucketed = records.withColumn(
            "number", _range_index(F.col("position"), splitters, position_type)
        )
        totals = [F.sum(name).alias(name) for name in ("size", "rows")]
        bounds = [F.min("position").alias("first"), F.max("position").alias("last")]
        ranges = sorted(bucketed.groupBy("number").agg(*totals, *bounds).collect())
        target_size = sum(part.size for part in ranges) / target_ranges
        oversized = [
            part.number
            for part in ranges
            if part.size > 2 * target_size and part.first != part.last
        ]
        if not oversized:
            return splitters, ranges

        # Sample with probability size / interval. Each sample represents `interval` bytes, or its own size if larger.
        interval = target_size / _SAMPLES_PER_RANGE
        sampled = bucketed.where(
            uniform_draw(F.lit(seed), "position") * interval < F.col("size")
        )
        sample_rows = (
            sampled.where(F.col("number").isin(oversized))
            .select("position", "size")
            .collect()
        )
        weights = {
            _Position(*position): max(size, interval) for position, size in sample_rows
        }
        splitters = sorted(
            {*splitters, *_quantile_boundaries(weights, target_size)},
            key=_Position.order,
        )
    raise RuntimeError(f"Some ranges were still overfull after {_MAX_PASSES} passes")


def _quantile_boundaries(
    weights: dict[_Position, float], target_size: float
) -> Iterator[_Position]:
    """Yield a splitter per `target_size` of sample weight, splitting within a key only if it reaches that weight."""
    running_weight = 0
    for key, positions in itertools.groupby(
        sorted(weights, key=_Position.order), lambda position: position.key
    ):
        positions = list(positions)
        key_weight = sum(weights[position] for position in positions)
        if key_weight >= target_size:
            yield _Position(key, -1)
            running_weight = 0
            for position in positions:
                running_weight += weights[position]
                if weights[position] >= target_size:
                    yield _Position(key, position.tie - 1)
                if running_weight >= target_size:
                    yield position
                    running_weight = 0
        running_weight += key_weight
        if running_weight >= target_size:
            yield _Position(key, _MAX_TIEBREAKER)
            running_weight = 0


def _shard_boundaries(
    ranges: Sequence[Row], num_shards: int, tolerance: float
) -> list[int]:
    """Return the index of each shard's first range, followed by the number of ranges."""
    offsets = list(itertools.accumulate((part.size for part in ranges), initial=0))
    all_boundaries = range(len(offsets))
    target_size = offsets[-1] / num_shards
    key_boundaries = [
        i
        for i in all_boundaries
        if i in (0, len(ranges)) or ranges[i - 1].last.key != ranges[i].first.key
    ]

    def find_nearest(boundaries: Sequence[int], target_offset: float) -> int:
        index = bisect.bisect(boundaries, target_offset, key=offsets.__getitem__)
        return min(
            boundaries[max(index - 1, 0) : index + 1],
            key=lambda i: abs(offsets[i] - target_offset),
        )

    def choose_boundary(target_offset: float) -> int:
        candidate = find_nearest(key_boundaries, target_offset)
        return (
            candidate
            if abs(offsets[candidate] - target_offset) <= tolerance * target_size
            else find_nearest(all_boundaries, target_offset)
        )

    return [
        0,
        *sorted(choose_boundary(shard * target_size) for shard in range(1, num_shards)),
        len(ranges),
    ]


def _range_index(
    position: Column, splitters: Sequence[_Position], position_type: str
) -> Column:
    sorted_splitters = literal_array(
        [splitter._asdict() for splitter in splitters], position_type
    )
    return let(position, lambda value: count_below(sorted_splitters, value))


def balanced_shards_query(
    spark: SparkSession, data_dir: str, num_shards: int = 8
) -> DataFrame:
    """Shuffle the documents into shards of nearly equal byte size, keeping identical texts adjacent.

    `grown_shard` is null because byte-balanced sharding does not guarantee where rows move when a shard is added.
    """
    text = F.coalesce("text", F.lit(""))
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    return assign_shards(
        documents, F.col("text_hash"), F.col("size"), num_shards
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "cast(NULL AS int) AS grown_shard",
    )
