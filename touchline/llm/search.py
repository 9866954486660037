"""Exact top-k search by integer inner product, with one ball tree for each shard of the vectors.

Query blocks search the shards in rounds of increasing size. After each round, a query's kth score becomes its
threshold for the remaining shards, which prune tree nodes that cannot reach it and return only competitive hits.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from touchline.llm.ball_tree import LEAST_SCORE, BallTree
from touchline.llm.ragged import Ragged
from touchline.llm.tables import read_corpus_table
from touchline.operators.keyed import top_rows_per_key
from touchline.session import LoopState, materialize

_TREE_SCHEMA = "shard int, ids binary, points binary, centres binary, radii binary"
_HIT_SCHEMA = "block int, query_no bigint, query_id bigint, vec_id bigint, score bigint"
# Each round searches this multiple of the shards already searched, giving about _WAVE_GROWTH * k new hits per query.
_WAVE_GROWTH = 8


@dataclass(frozen=True)
class VectorIndex:
    """A sharded ball tree index. `trees` has one row per non-empty shard."""

    trees: DataFrame
    shards: int
    dimensions: int


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Map each component x to floor(scale * x). Return null for a null vector or any null or non-finite component."""
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def build_index(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    shard_cells: int = 2**20,
) -> VectorIndex:
    """Index every integer vector, in shards of about `shard_cells` components.

    The partitioning hash includes the id, so a vector shared by many rows is spread across shards to avoid skew.
    """
    vectors = _filter_valid_vectors(df, id_column, vector_column)
    count, dimensions = vectors.agg(
        F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
    ).first()
    num_shards = max(1, math.ceil(count * dimensions / shard_cells))

    def build_tree(key: tuple, group: pa.Table) -> pa.Table:
        tree = BallTree.build(
            group["id"].to_numpy(),
            _to_padded_matrix(group["vector"].combine_chunks(), dimensions),
        )
        arrays = {name: [array.tobytes()] for name, array in vars(tree).items()}
        return pa.table({"shard": pa.array(key, pa.int32()), **arrays})

    return VectorIndex(
        materialize(
            _partition_vectors(vectors, "shard", num_shards).applyInArrow(
                build_tree, _TREE_SCHEMA
            )
        ),
        num_shards,
        dimensions,
    )


def top_k(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    block_rows: int = 1024,
) -> DataFrame:
    """Return up to `k` top matches per query by inner product: `query_id`, 1-based `rank`, `vec_id`, `score`.

    Ties are broken by ascending id, and rows with the query's own id are excluded. Rows with a null id, vector
    or component are ignored on both sides; if no valid rows remain, the result is empty. Shorter vectors are
    zero-padded. Neither candidates nor queries are deduplicated. Scores that overflow are clamped to the
    64-bit range. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = _filter_valid_vectors(queries, id_column, vector_column)
    grouped = _partition_vectors(
        queries, "block", max(1, math.ceil(queries.count() / block_rows))
    )
    blocks = materialize(
        grouped.agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
    )

    state, top_hits, start = LoopState(), None, 0
    while start < index.shards:
        stop = min(index.shards, max(1, start * (1 + _WAVE_GROWTH)))
        # Stagger the blocks' starting shards so that early rounds also use the whole cluster.
        shard_id = F.expr(
            f"explode(transform(sequence({start}, {stop - 1}), step -> (block + step) % {index.shards}))"
        )
        probes = (
            _with_score_thresholds(blocks, top_hits, k)
            .withColumn("shard", shard_id)
            .join(index.trees, "shard")
        )
        hits = probes.mapInArrow(
            partial(_search_shards, k, index.dimensions), _HIT_SCHEMA
        )
        hits = hits if top_hits is None else hits.unionByName(top_hits.drop("place"))
        top_hits = state.advance(
            top_rows_per_key(
                hits, ["block", "query_no"], [F.desc("score"), F.asc("vec_id")], k
            )
        )
        start = stop
    return top_hits.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    typed = F.struct(
        F.col(id_column).cast("bigint"), F.col(vector_column).cast("array<bigint>")
    )
    # The generator blocks predicate pushdown, so a derived vector (e.g. from `quantize`) is evaluated only once.
    vectors = df.select(F.inline(F.array(typed)).alias("id", "vector"))
    return vectors.where(F.isnotnull("id") & F.forall("vector", F.isnotnull))


def _partition_vectors(
    vectors: DataFrame, partition_column: str, num_partitions: int
) -> GroupedData:
    keyed = vectors.withColumn(
        partition_column,
        F.pmod(F.xxhash64("id", "vector"), F.lit(num_partitions)).cast("int"),
    )
    return keyed.repartitionById(num_partitions, partition_column).groupBy(
        partition_column
    )


def _with_score_thresholds(
    blocks: DataFrame, top_hits: DataFrame | None, k: int
) -> DataFrame:
    """Add `floors`: the current kth score of each query in the block that already has k hits."""
    if top_hits is None:
        return blocks.withColumn(
            "floors", F.lit(None).cast("array<struct<query_no: bigint, score: bigint>>")
        )
    thresholds = F.collect_list(F.struct("query_no", "score")).alias("floors")
    return blocks.join(
        top_hits.where(F.col("place") == k).groupBy("block").agg(thresholds),
        "block",
        "left",
    )


def _search_shards(
    k: int, dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for probe in (row for batch in batches for row in batch.to_struct_array()):
        ids, points = (
            np.frombuffer(probe[name].as_py(), np.int64) for name in ("ids", "points")
        )
        centres, radii = (
            np.frombuffer(probe[name].as_py(), np.float64)
            for name in ("centres", "radii")
        )
        tree = BallTree(
            ids, points.reshape(-1, dimensions), centres.reshape(-1, dimensions), radii
        )

        query_ids, vectors = probe["queries"].values.flatten()
        thresholds = np.full(len(query_ids), LEAST_SCORE)
        for threshold in probe["floors"].as_py() or ():
            thresholds[threshold["query_no"]] = threshold["score"]
        query_indices, vec_ids, scores = tree.search(
            query_ids.to_numpy(), _to_padded_matrix(vectors, dimensions), thresholds, k
        )
        columns = [
            pa.repeat(probe["block"], len(query_indices)),
            query_indices,
            query_ids.take(query_indices),
            vec_ids,
            scores,
        ]
        yield pa.record_batch(
            columns, names=["block", "query_no", "query_id", "vec_id", "score"]
        )


def _to_padded_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Stack vectors into a zero-padded matrix. Components past `dimensions` only multiply zeros, so are dropped."""
    components = Ragged.of_lists(pc.list_slice(vectors, 0, dimensions))
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    matrix[np.arange(dimensions) < components.lengths[:, None]] = components.values
    return matrix


def top_inner_products_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five matches among all embeddings, at eight bits of precision, for every fiftieth id."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_k(build_index(vectors), vectors.where("vec_id % 50 = 0"), k=5)
