"""Test that shards are ordered key ranges of nearly equal size with contiguous slots, regardless of key skew."""

import itertools
import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.compare import get_executed_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, read_sample_texts, write_documents
from touchline.llm.sharding import assign_shards, balanced_shards_query, write_shards


def sort_and_check_slots(rows: list) -> list:
    """Sort rows by shard and slot, and assert that each shard's slots are contiguous from 0."""
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    for _, shard_rows in itertools.groupby(rows, lambda row: row.shard):
        assert all(row.slot == slot for slot, row in enumerate(shard_rows))
    return rows


def shard_imbalance(rows: list, num_shards: int) -> float:
    sizes = [
        sum(row.size for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    return max(abs(size * num_shards / sum(sizes) - 1) for size in sizes)


def test_only_hot_key_is_split_across_shards(spark, settings, tmp_path):
    rng = random.Random(0)
    rows = [
        (n, "hot" if n % 3 == 0 else f"é{rng.randrange(9000)}", rng.randint(1, 30) ** 2)
        for n in range(40_000)
    ]
    df = spark.createDataFrame(rows, "doc_id bigint, name string, size bigint")
    sharded_df = assign_shards(df, F.col("name"), F.col("size"), 5)
    actual = sort_and_check_slots(sharded_df.collect())
    assert sorted(row[:3] for row in actual) == rows
    assert [row.name for row in actual] == sorted(row.name for row in actual)
    assert shard_imbalance(actual, 5) < 0.04
    shards_per_key = Counter(
        name for name, _ in {(row.name, row.shard) for row in actual}
    )
    assert [name for name, count in shards_per_key.items() if count > 1] == ["hot"]
    assert (
        sharded_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 1.5 * 40_000 / 8
    )

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    assert [n for file in files for n in pq.read_table(file)["doc_id"].to_pylist()] == [
        row.doc_id for row in actual
    ]
    settings({"spark.sql.shuffle.partitions": 3})
    assert (
        sort_and_check_slots(
            assign_shards(df.repartition(5), F.col("name"), F.col("size"), 5).collect()
        )
        == actual
    )


def test_handles_nulls_duplicates_oversized_record_and_column_name_collisions(spark):
    rows = [
        (None, None, None),
        (None, None, None),
        (1, None, -4),
        (2, 5, 10**12),
        (3, -(2**63), 1),
        *[(4, 9, 1)] * 500,
    ]
    df = spark.createDataFrame(rows, "doc_id int, key bigint, size bigint")
    df = df.withColumns(
        dict.fromkeys(["position", "Home", "task", "shard"], F.lit("x"))
    )
    sharded_df = assign_shards(df, F.col("key"), F.col("size"), 4)
    actual = sort_and_check_slots(sharded_df.collect())
    assert sharded_df.columns == [*df.columns, "slot"]
    assert Counter(row[:6] for row in actual) == Counter(
        (*row, "x", "x", "x") for row in rows
    )
    assert [row.key for row in actual[:5]] == [None, None, None, -(2**63), 5]


def test_identical_rows_are_balanced_across_shards(spark):
    duplicates_df = spark.range(3000).selectExpr(
        "cast(NULL AS int) AS doc_id", "'same' AS serial", "1 AS size"
    )
    actual = sort_and_check_slots(
        assign_shards(duplicates_df, F.col("serial"), F.col("size"), 3).collect()
    )
    assert [row[:3] for row in actual] == [
        (None, "same", 1)
    ] * 3000 and shard_imbalance(actual, 3) < 0.04


def test_documents_are_balanced_by_byte_size(spark, tmp_path, data_root):
    texts = [*EDGE_CASE_TEXTS, *read_sample_texts(data_root, "sf0.01")]
    sharded_df = balanced_shards_query(spark, write_documents(tmp_path, texts))
    actual = sort_and_check_slots(sharded_df.collect())
    encoded = [(text or "").encode() for text in texts]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in enumerate(encoded)
    ]
    assert sorted(row[:4] for row in actual) == expected
    assert shard_imbalance(actual, 8) < 0.08
    assert "Python" not in get_executed_plan(sharded_df)


def test_handles_empty_table(spark, tmp_path):
    assert balanced_shards_query(spark, write_documents(tmp_path, [])).collect() == []
