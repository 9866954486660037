"""Block Jacobi solver for batches of sparse systems of the form `value = base + weighted sum of other values`."""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.errors import NotConverged
from touchline.operators.blocks import (
    find_oversized_groups,
    map_blocks,
    factorize_rows,
    stack_columns,
)
from touchline.operators.keyed import lookup_join
from touchline.operators.ordered import with_running_total
from touchline.session import block_rows, materialize, shuffle_partitions

TOLERANCE = 1e-10
# Corrections are rounded to multiples of this step, far below the tolerance, so they sum exactly and
# compress better as they shrink.
_ROUNDING_STEP = 2.0**-42

# A block's arrays are stored as one row per chunk: `part` names the array and `strip` is the chunk's offset.
# In routing and message rows, `strip` holds the other block's ID instead.
_CHUNK_KEY_SCHEMA = "block bigint, part string, strip bigint"
_CHUNK_LENGTH = 4096


def solve_linear(
    nodes: DataFrame, edges: DataFrame, group: str, rate: float, near: str | None = None
) -> DataFrame:
    """Solve `value = base + scale * sum(weight * value of source)` and add the `value` column to `nodes`.

    `nodes` has the columns `group`, `node`, `base` and `scale`; `edges` has `group`, `node`, `source` and
    `weight`, and is scanned several times. Each Jacobi iteration must scale the error by at most `rate`,
    or `NotConverged` is raised.

    Each group is partitioned into blocks of bounded size. Every block is solved with NumPy while its boundary
    inputs are held fixed, and the blocks then exchange boundary deltas until the values converge. Edges are
    not reshuffled between iterations. Nodes with the same value in the `near` column are co-located to
    reduce cross-block edges.
    """
    steps = 10 + 2 * math.ceil(math.log(TOLERANCE) / math.log(rate))
    oversized = find_oversized_groups(edges, group)
    if oversized is None:
        return _solve_unpartitioned(nodes, edges, group, steps)
    inputs = materialize(nodes), edges
    small, large = (
        [lookup_join(df, oversized, [group], how) for df in inputs]
        for how in ("left_anti", "left_semi")
    )
    return _solve_unpartitioned(*small, group, steps).unionByName(
        _solve_partitioned(*large, group, steps, near)
    )


def _solve_unpartitioned(
    nodes: DataFrame, edges: DataFrame, group: str, steps: int
) -> DataFrame:
    equations = nodes.withColumn("value", F.col("base").cast("double"))
    rows = equations.unionByName(edges, allowMissingColumns=True)
    return map_blocks(
        rows,
        [group],
        partial(_solve_groups, group, steps),
        equations.schema.toNullable(),
    )


def _solve_partitioned(
    nodes: DataFrame, edges: DataFrame, group: str, steps: int, near: str | None
) -> DataFrame:
    spark = nodes.sparkSession
    assigned_nodes = materialize(_assign_blocks(nodes, edges, group, near))
    blocks = materialize(_pack_blocks(assigned_nodes, edges, group), "zstd")
    arrays = blocks.where("names IS NULL").drop(group, "names")
    layout = arrays.unionByName(
        _build_routing_table(blocks, assigned_nodes, group), allowMissingColumns=True
    )
    # A materialized cache preserves its partitioning, so each iteration shuffles only the messages.
    layout = layout.repartition(
        shuffle_partitions(spark), "block"
    ).sortWithinPartitions("block")
    layout.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        layout.count()
        corrections = _run_block_iterations(layout, steps)
    finally:
        layout.unpersist()
    terms = corrections.repartition(shuffle_partitions(spark), "block").select(
        "block", "strip", F.posexplode("values")
    )
    values = terms.groupBy("block", F.expr("int(strip + pos) AS slot")).agg(
        F.sum("col").alias("value")
    )
    return (
        assigned_nodes.join(values, ["block", "slot"], "left")
        .fillna(0, "value")
        .select(*nodes.columns, "value")
    )


def _run_block_iterations(layout: DataFrame, steps: int) -> DataFrame:
    """Return the chunks of each block's initial solution and later corrections, which sum to the final solution."""
    schema = f"{_CHUNK_KEY_SCHEMA}, values array<double>, change double"
    corrections = []
    messages = layout.sparkSession.createDataFrame([], schema).limit(0)
    for iteration in range(steps):
        cogrouped = layout.groupBy("block").cogroup(messages.groupBy("block"))
        solved = cogrouped.applyInArrow(
            lambda block, inbox: _solve_block(steps, not iteration, block, inbox),
            schema,
        )
        solved = materialize(solved, "zstd")
        corrections.append(solved.where("part = 'correction'"))
        if iteration and solved.where(F.col("change") > TOLERANCE).isEmpty():
            return reduce(DataFrame.union, corrections)
        messages = solved.where("part = 'message'")
    raise NotConverged(f"The values still moved after {steps} exchanges.")


def _assign_blocks(
    nodes: DataFrame, edges: DataFrame, group: str, near: str | None
) -> DataFrame:
    """Assign each node a `block` and a `slot` in it, flagging it as a `hub` if its in-degree exceeds the block size."""
    block_size = block_rows(nodes.sparkSession)
    degrees = edges.groupBy(group, "node").agg(F.count("*").alias("degree"))
    weighted = (
        lookup_join(nodes, degrees, [group, "node"])
        .fillna(0, "degree")
        .withColumn("hub", F.col("degree") > block_size)
    )
    weighted = materialize(
        weighted.withColumn("load", F.expr("if(hub, 1, degree + 1)"))
    )
    cumulative = with_running_total(
        weighted, [group, near, "node"] if near else [group, "node"], "load", "so_far"
    )
    block_window = Window.partitionBy(
        group, F.expr(f"(so_far - load) div {block_size}")
    ).orderBy("so_far")
    block_and_slot = F.min("so_far").over(block_window).alias("block"), (
        F.row_number().over(block_window) - 1
    ).alias("slot")
    return cumulative.select(*nodes.columns, "hub", *block_and_slot)


def _pack_blocks(assigned_nodes: DataFrame, edges: DataFrame, group: str) -> DataFrame:
    """Pack each block into array chunks. An edge goes in its target's block, or its source's if the target is a hub."""
    node_blocks = assigned_nodes.select(group, "node", "block")
    hubs = materialize(assigned_nodes.where("hub").select(group, "node"))
    non_hub_edges, hub_edges = (
        lookup_join(edges, hubs, [group, "node"], how)
        for how in ("left_anti", "left_semi")
    )
    assigned_edges = lookup_join(
        non_hub_edges, node_blocks, [group, "node"], "inner"
    ).unionByName(
        lookup_join(
            hub_edges,
            node_blocks.toDF(group, "source", "block"),
            [group, "source"],
            "inner",
        )
    )
    nodes_by_block = assigned_nodes.select(
        "block", "slot", group, "node", "base", "scale"
    ).groupBy("block")
    edges_by_block = assigned_edges.selectExpr(
        "block AS home", "node", "source", "weight"
    ).groupBy("home")
    dtypes = dict(assigned_nodes.dtypes)
    array_fields = (
        f"slots array<int>, values array<double>, names array<{dtypes['node']}>"
    )
    return nodes_by_block.cogroup(edges_by_block).applyInArrow(
        lambda nodes, edges: _pack_block(group, nodes, edges),
        f"{_CHUNK_KEY_SCHEMA}, {array_fields}, {group} {dtypes[group]}",
    )


def _pack_block(group: str, nodes: pa.Table, edges: pa.Table) -> pa.Table:
    """Encode node IDs as slots. Remote nodes follow local ones and are listed as `read` (source) or `fed` (target)."""
    nodes = nodes.sort_by("slot")
    node_ids = pa.chunked_array(
        [*nodes["node"].chunks, *edges["node"].chunks, *edges["source"].chunks]
    )
    encoded = node_ids.combine_chunks().dictionary_encode(null_encoding="encode")
    target, source = encoded.indices.to_numpy()[len(nodes) :].reshape(2, -1)
    rows = [
        *_split_into_chunks("target", slots=target),
        *_split_into_chunks("source", slots=source),
    ]
    for part, table in (("base", nodes), ("scale", nodes), ("weight", edges)):
        rows += _split_into_chunks(part, values=table[part].to_numpy().astype(float))
    for part, slots in (("read", source), ("fed", target)):
        remote_slots = np.unique(slots[slots >= len(nodes)])
        rows += _split_into_chunks(
            part,
            slots=remote_slots,
            names=encoded.dictionary.take(remote_slots).to_pylist(),
        )
    common_fields = {name: nodes[name][0].as_py() for name in ("block", group)}
    array_fields = {
        "slots": pa.list_(pa.int32()),
        "values": pa.list_(pa.float64()),
        "names": pa.list_(node_ids.type),
    }
    return _build_chunk_table(
        [common_fields | row for row in rows], array_fields | {group: nodes[group].type}
    )


def _build_routing_table(
    blocks: DataFrame, assigned_nodes: DataFrame, group: str
) -> DataFrame:
    """Return the matching `send` and `receive` slots for each pair of adjacent blocks."""
    remote_chunks = blocks.where("names IS NOT NULL")
    remote_nodes = remote_chunks.selectExpr(
        group,
        "part",
        "block AS user",
        "inline(arrays_zip(names, slots)) AS (node, copy)",
    )
    routes = lookup_join(
        remote_nodes,
        assigned_nodes.select(group, "node", "block", "slot"),
        [group, "node"],
        "inner",
    ).selectExpr(
        "if(part = 'read', block, user) AS sender",
        "if(part = 'read', user, block) AS receiver",
        "struct(if(part = 'read', slot, copy) AS sent, if(part = 'read', copy, slot) AS received) AS route",
    )
    routes_by_pair = routes.groupBy("sender", "receiver").agg(
        F.sort_array(F.collect_list("route")).alias("routes")
    )
    stack_args = "sender, 'send', receiver, routes.sent, receiver, 'receive', sender, routes.received"
    return routes_by_pair.selectExpr(
        f"stack(2, {stack_args}) AS (block, part, strip, slots)"
    )


def _solve_block(
    steps: int, is_first_iteration: bool, layout: pa.Table, inbox: pa.Table
) -> pa.Table:
    """Compute a block's next correction and its outgoing messages.

    The first iteration is driven by `base`, and later ones only by the messages in `inbox`.
    """
    parts = defaultdict(dict)
    for table, column in ((layout, "slots"), (layout, "values"), (inbox, "values")):
        for part, chunk_key, chunk in zip(
            table["part"].to_pylist(), table["strip"].to_pylist(), table[column]
        ):
            if chunk.is_valid:
                parts[part][chunk_key] = chunk.values.to_numpy()

    def concat_chunks(part: str) -> np.ndarray:
        return np.concatenate(
            [parts[part][offset] for offset in sorted(parts[part])]
            or [np.zeros(0, np.int32)]
        )

    base = concat_chunks("base")
    target = concat_chunks("target").astype(np.intp)
    source = concat_chunks("source").astype(np.intp)
    boundary = np.zeros(
        max(len(base), target.max(initial=0) + 1, source.max(initial=0) + 1)
    )
    for sender in sorted(parts["message"]):
        boundary[parts["receive"][sender]] += parts["message"][sender]
    base = base if is_first_iteration else np.zeros(len(base))
    weight = concat_chunks("weight")
    correction = (
        np.round(
            _iterate_to_convergence(
                steps, base, concat_chunks("scale"), (target, source, weight), boundary
            )
            / _ROUNDING_STEP
        )
        * _ROUNDING_STEP
    )
    deltas = np.concatenate([correction, boundary[len(base) :]])
    # Messages carry the deltas of local nodes and the change in this block's contribution to remote hubs.
    deltas[len(base) :] = np.bincount(target, weight * deltas[source], len(deltas))[
        len(base) :
    ]

    block_id = layout["block"][0].as_py()
    common_fields = {"block": block_id, "change": np.abs(correction).max()}
    rows = [
        common_fields | row
        for row in _split_into_chunks("correction", values=correction)
    ]
    for receiver, slots in parts["send"].items():
        rows.append(
            {
                "block": receiver,
                "part": "message",
                "strip": block_id,
                "values": deltas[slots],
            }
        )
    rows = [row for row in rows if row["values"].any()]
    return _build_chunk_table(
        rows, {"values": pa.list_(pa.float64()), "change": pa.float64()}
    )


def _solve_groups(group: str, steps: int, rows: pa.Table) -> pa.Table:
    """Solve a batch of complete groups together. Rows with a non-null `weight` are edges; the rest are nodes."""
    is_edge = rows["weight"].is_valid().to_numpy()
    nodes = rows.filter(~is_edge)
    weight = rows["weight"].drop_null().to_numpy()
    codes, unique_indices = factorize_rows(
        stack_columns(rows, group, group), stack_columns(rows, "node", "source")
    )
    codes = codes.reshape(2, -1)
    slot_by_code = np.zeros(len(unique_indices), np.int64)
    slot_by_code[codes[0, ~is_edge]] = np.arange(len(nodes))
    target, source = slot_by_code[codes[:, is_edge]]

    base, scale = (nodes[name].to_numpy().astype(float) for name in ("base", "scale"))
    value = _iterate_to_convergence(
        steps, base, scale, (target, source, weight), np.zeros(len(base))
    )
    node_columns = {
        name: nodes[name]
        for name in nodes.drop_columns(["source", "weight"]).column_names
    }
    return pa.table(node_columns | {"value": value})


def _iterate_to_convergence(
    steps: int, base: np.ndarray, scale: np.ndarray, edges: tuple, boundary: np.ndarray
) -> np.ndarray:
    """Run Jacobi iterations until the local node values converge.

    `boundary` holds the external contribution to each local node, followed by the value of each remote node.
    """
    (target, source, weight), num_local, value = edges, len(base), base
    for _ in range(steps):
        weighted_sum = np.bincount(
            target,
            weight * np.concatenate([value, boundary[num_local:]])[source],
            len(boundary),
        )
        previous = value
        value = base + scale * (boundary[:num_local] + weighted_sum[:num_local])
        if np.abs(value - previous).max() <= TOLERANCE / 100:
            return value
    raise NotConverged(f"The values of a block still moved after {steps} steps.")


def _split_into_chunks(part: str, **arrays: np.ndarray | list) -> Iterator[dict]:
    for start in range(0, max(map(len, arrays.values())), _CHUNK_LENGTH):
        chunks = {
            name: array[start : start + _CHUNK_LENGTH] for name, array in arrays.items()
        }
        yield {"part": part, "strip": start, **chunks}


def _build_chunk_table(
    rows: list[dict], column_types: dict[str, pa.DataType]
) -> pa.Table:
    schema = pa.schema(
        {"block": pa.int64(), "part": pa.string(), "strip": pa.int64(), **column_types}
    )
    return pa.Table.from_pylist(rows, schema)
