"""Test that branch-and-bound top-k search exactly matches brute-force scoring."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_tables_equal
from tests.llm.corpus import run_sql
from touchline.llm import ball_tree
from touchline.llm.ball_tree import LEAST_SCORE, BallTree
from touchline.llm.search import build_index, quantize, top_inner_products_query, top_k

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries: list, rows: list, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], start=1)
        ]
    return sorted(results)


def test_top_k_across_shards_and_blocks_with_ties_and_skew(spark):
    rng = np.random.default_rng(0)
    points = rng.integers(-3, 4, (1800, 4))
    points[::3] = [3, -2, 1, 0]
    rows = list(zip((rng.permutation(1800) - 900).tolist(), points.tolist()))
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    index = build_index(vectors_df, shard_cells=600)
    assert (
        index.shards == 12
        and index.trees.agg(F.max(F.length("ids"))).first()[0] < 8 * 200
    )
    actual_df = top_k(index, vectors_df.where("vec_id % 30 = 0"), 5, block_rows=25)
    assert sorted(actual_df.collect()) == brute_force_top_k(
        [row for row in rows if row[0] % 30 == 0], rows, 5
    )


def test_handles_edge_case_vectors_duplicates_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [0, 0]),
        (2, []),
        (3, [-5]),
        (3, [-5]),
        (4, [2**30 + 1, 1, 9]),
        (5, [2**31 + 1, 1]),
        (5, [7, 7]),
    ]
    vectors_df = spark.createDataFrame(
        [*valid_rows, (None, [1, 1]), (6, None), (7, [1, None])], VECTORS_SCHEMA
    )
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(["id", "shard", "block", "score"], F.lit("x"))
    )
    assert sorted(
        top_k(build_index(vectors_df, shard_cells=6), vectors_df, 9).collect()
    ) == brute_force_top_k(valid_rows, valid_rows, 9)
    assert top_k(build_index(vectors_df.limit(0)), vectors_df, 2).collect() == []
    assert top_k(build_index(vectors_df), vectors_df.limit(0), 2).collect() == []


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [
        [0.5, -0.001, 0.0039],
        [],
        None,
        [1.0, None],
        [math.nan],
        [0.0, -math.inf],
    ]
    df = spark.createDataFrame(
        [[vector] for vector in vectors], "embedding array<float>"
    )
    assert [row[0] for row in df.select(quantize("embedding")).collect()] == [
        [128, -1, 0],
        [],
        *[None] * 4,
    ]


def test_bounds_and_score_thresholds_prune_most_of_clustered_shard(monkeypatch):
    rng = np.random.default_rng(1)
    points = rng.integers(-999, 999, (16, 8)).repeat(512, axis=0) + rng.integers(
        -9, 9, (8192, 8)
    )
    tree = BallTree.build(np.arange(8192), points)
    original_offer = ball_tree._TopKBuffer.offer
    leaf_visits = []
    monkeypatch.setattr(
        ball_tree._TopKBuffer,
        "offer",
        lambda *args: leaf_visits.append(1) or original_offer(*args),
    )
    _, _, scores = tree.search(np.array([-1]), points[:1], np.array([LEAST_SCORE]), 3)
    assert (
        scores.tolist() == sorted(points @ points[0], reverse=True)[:3]
        and len(leaf_visits) < 64 / 3
    )
    leaf_visits.clear()
    assert (
        not len(tree.search(np.array([-1]), points[:1], 3 * scores[:1], 3)[0])
        and not leaf_visits
    )


@pytest.mark.parametrize("bits", [9, 13, 24, 30])
def test_scores_are_exact_at_every_magnitude(bits):
    points = 2**bits - np.random.default_rng(bits).integers(4, size=(300, 5))
    actual = BallTree.build(np.arange(300), points).search(
        np.arange(3), points[:3], np.full(3, LEAST_SCORE), 20
    )
    rows = list(enumerate(points.tolist()))
    assert list(zip(*actual)) == [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(rows[:3], rows, 20)
    ]


def test_query_matches_sql_on_sample_embeddings(spark, data_root):
    data_dir = data_root / "sf0.001"
    assert_tables_equal(
        top_inner_products_query(spark, str(data_dir)),
        run_sql("top_inner_products", data_dir, "embeddings"),
    )
