"""Test the generic operators against brute-force results and under data skew."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_tables_equal, get_executed_plan
from tests.made_up import create_df
from touchline.errors import NotConverged
from touchline.operators.blocks import map_blocks
from touchline.operators.checks import Check, evaluate_checks
from touchline.operators.graph import connected_components
from touchline.operators.keyed import (
    ascending,
    lookup_join,
    repeat_rows,
    top_rows_per_key,
)
from touchline.operators.linear import solve_linear
from touchline.operators.ordered import (
    slice_histories,
    with_lookback,
    with_row_numbers,
    with_running_total,
)
from touchline.operators.sizing import hot_keys

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def lopsided(spark):
    """Return 6,000 skewed rows: a third are identical, a third have a null key, and the rest are evenly distributed."""
    return spark.range(6000, numPartitions=8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'copy' WHEN 1 THEN NULL ELSE string(id % 100) END AS key",
        "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 7 != 0 THEN id % 500 END AS step",
    )


def test_hot_keys_returns_keys_above_skew_threshold(lopsided, settings):
    assert hot_keys(lopsided, "key") == []
    settings({"spark.touchline.hotKeyRows": 10})
    assert set(hot_keys(lopsided, "key")) == {"copy", None}


def test_hot_key_slice_size_is_bounded(lopsided, settings):
    settings({"spark.touchline.hotKeyRows": 100})
    sliced, _ = slice_histories(lopsided, "key", ["step"], overlap=4)
    assert (
        sliced.groupBy("key", "slice_no").count().agg(F.max("count")).first()[0] < 200
    )


@pytest.mark.parametrize("reach", [4, 300])
def test_sliced_window_matches_native_window(lopsided, settings, reach):
    def build_columns(window):
        return {
            "total": F.sum("step").over(window.rowsBetween(-reach, 0)),
            "before": F.lag("step").over(window),
        }

    settings({"spark.touchline.hotKeyRows": 100} | NO_COALESCE_CONF)
    expected = lopsided.withColumns(
        build_columns(Window.partitionBy("key").orderBy(*ascending(["step"])))
    )
    assert_tables_equal(
        with_lookback(lopsided, "key", ["step"], reach, build_columns), expected
    )


def test_row_numbering_writes_sorted_files_and_distributes_duplicates(
    lopsided, settings, tmp_path
):
    settings(NO_COALESCE_CONF)
    numbered = (
        with_row_numbers(lopsided, ["key", "step"], str(tmp_path / "sorted"))
        .orderBy("row_no")
        .collect()
    )
    expected = [
        row.asDict() for row in lopsided.orderBy(*ascending(["key", "step"])).collect()
    ]
    rows_by_file = [
        pq.read_table(file).to_pylist()
        for file in sorted((tmp_path / "sorted").glob("part-*"))
    ]
    assert [row.asDict() for row in numbered] == [
        row | {"row_no": n} for n, row in enumerate(expected, start=1)
    ]
    assert list(itertools.chain(*rows_by_file)) == expected
    assert max(map(len, rows_by_file)) < 1200


def test_running_total(spark, settings):
    settings(NO_COALESCE_CONF)
    totals = with_running_total(
        spark.range(3000).selectExpr("id", "id % 11 - 3 AS n"), ["id"], "n", "so_far"
    )
    expected = itertools.accumulate(i % 11 - 3 for i in range(3000))
    assert [row.so_far for row in totals.orderBy("id").collect()] == list(expected)


def test_lookup_join_uses_skew_join_when_too_large_to_broadcast(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    ids = spark.range(100_000, numPartitions=8)
    df = ids.selectExpr("if(id % 5 = 0, id % 1000, NULL) AS key", "xxhash64(id) AS n")
    joined = lookup_join(df, df.groupBy("key").agg(F.max("n").alias("most")), ["key"])
    assert joined.toArrow()["most"].null_count == 0
    assert "skew=true" in get_executed_plan(joined)


def test_top_rows_per_key_applies_partial_limit_before_shuffle(lopsided):
    top_rows = top_rows_per_key(lopsided, ["key"], ascending(["step"]), 2)
    assert len(top_rows.collect()) == 2 * 102
    assert ", 2, Partial" in get_executed_plan(top_rows)


def test_repeat_rows(spark):
    counts = {"a": 1, "b": 10_000, "c": 25_001}
    repeated = repeat_rows(
        create_df(spark, "name string, times bigint", list(counts.items())), "times"
    )
    assert dict(repeated.groupBy("name").count().collect()) == counts


@pytest.mark.parametrize("few_edges", [0, 50_000])
def test_connected_components_of_chain_star_self_loop_and_pair(
    spark, settings, few_edges
):
    settings({"spark.touchline.hotKeyRows": few_edges})
    chain = random.Random(1).sample(range(400), 400)
    edges = [
        *itertools.pairwise(chain),
        *[(1000, spoke) for spoke in range(1001, 1200)],
        (2000, 2000),
        (3000, 3001),
    ]
    labelled = connected_components(create_df(spark, "a bigint, b bigint", edges * 2))
    components = labelled.groupBy("component").agg(F.sort_array(F.collect_list("node")))
    assert sorted(nodes for _, nodes in components.collect()) == [
        [*range(400)],
        [*range(1000, 1200)],
        [2000],
        [3000, 3001],
    ]


def test_map_blocks_keeps_blocks_intact_and_bounds_batch_size(spark, settings):
    def summarise_batch(batch: pa.Table) -> pa.Table:
        blocks = batch.group_by("key").aggregate([("id", "count")])
        return blocks.append_column("held", pa.repeat(len(batch), len(blocks)))

    settings(
        {
            "spark.touchline.blockRows": 100,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
        }
    )
    df = spark.range(80**2).selectExpr("id", "floor(sqrt(id)) AS key")
    actual = sorted(
        map_blocks(
            df, ["key"], summarise_batch, "key bigint, id_count bigint, held bigint"
        ).collect()
    )
    assert [row[:2] for row in actual] == [(key, 2 * key + 1) for key in range(80)]
    assert max(row.held for row in actual) < 100 + 159


@pytest.mark.parametrize(
    ("block_rows", "failure"), [(100, PythonException), (1, NotConverged)]
)
def test_solve_linear_raises_on_non_convergence(spark, settings, block_rows, failure):
    settings(
        {"spark.touchline.blockRows": block_rows, "spark.sql.shuffle.partitions": 1}
    )
    nodes = create_df(
        spark,
        "name string, node bigint, base double, scale double",
        [("a", 1, 1, 2), ("a", 2, 1, 2)],
    )
    edges = create_df(
        spark,
        "name string, node bigint, source bigint, weight double",
        [("a", 1, 2, 1), ("a", 2, 1, 1)],
    )
    with pytest.raises(failure, match="still moved"):
        solve_linear(nodes, edges, "name", rate=1e-20).collect()


def test_solve_linear_matches_numpy_for_single_and_multi_block_systems(spark, settings):
    settings({"spark.touchline.blockRows": 50})
    rng = np.random.default_rng(5)
    nodes, edges, expected = [], [], {}
    for group, size in [("small", 4), ("also small", 6), ("large", 12)]:
        weights, base = rng.dirichlet(np.ones(size), size), rng.random(size)
        nodes += [(group, 2**60 + node, base[node], 0.1) for node in range(size)]
        edges += [
            (group, 2**60 + node, 2**60 + source, weight)
            for (node, source), weight in np.ndenumerate(weights)
        ]
        solution = np.linalg.solve(np.eye(size) - 0.1 * weights, base)
        expected |= {
            (group, 2**60 + node): value for node, value in enumerate(solution)
        }
    result = solve_linear(
        create_df(
            spark,
            "name string, node bigint, base double, scale double",
            [*nodes, ("unlinked", 1, 0.5, 0.1)],
        ),
        create_df(
            spark, "name string, node bigint, source bigint, weight double", edges
        ),
        "name",
        rate=0.1,
    )
    actual = {(row.name, row.node): row.value for row in result.collect()}
    assert actual == pytest.approx(expected | {("unlinked", 1): 0.5}, abs=1e-9)


def test_solve_linear_handles_node_degree_above_block_size(spark, settings):
    settings({"spark.touchline.blockRows": 10, "spark.sql.shuffle.partitions": 2})
    weights = np.zeros((16, 16))
    base = np.arange(16.0)
    weights[:2], weights[2:, 0] = 1 / 16, 1
    nodes = [(None, node, base[node], 0.01) for node in range(16)]
    edges = [
        (None, node, source, weight)
        for (node, source), weight in np.ndenumerate(weights)
        if weight
    ]
    result = solve_linear(
        create_df(spark, "name string, node bigint, base double, scale double", nodes),
        create_df(
            spark, "name string, node bigint, source bigint, weight double", edges
        ),
        "name",
        rate=0.01,
    )
    expected = np.linalg.solve(np.eye(16) - 0.01 * weights, base)
    assert [row.value for row in result.orderBy("node").collect()] == pytest.approx(
        expected, abs=1e-9
    )


def test_evaluate_checks_counts_failures_for_each_check_type(spark):
    models = {
        "child": create_df(
            spark, "key bigint", [(1,), (1,), (2,), (2,), (2,), (3,), (None,), (None,)]
        ),
        "parent": create_df(spark, "id bigint", [(1,), (None,), (9,)]),
        "empty": create_df(spark, "key bigint", []),
    }
    expected = {
        Check("child", "key", "not_null"): 2,
        Check("child", "key", "unique"): 2,
        Check("child", "key", "accepted_values", accepted=(1, 3)): 1,
        Check("child", "key", "relationships", parent=("parent", "id")): 4,
        Check("parent", "id", "unique"): 0,
        Check("empty", "key", "not_null"): 0,
    }
    assert set(map(tuple, evaluate_checks(models, list(expected)).collect())) == {
        (
            check.model,
            check.column,
            check.name,
            failures,
            "fail" if failures else "pass",
        )
        for check, failures in expected.items()
    }
