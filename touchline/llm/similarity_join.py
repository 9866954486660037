"""Exact Jaccard self-join on word shingles, using the grouped prefix join (Bouros, Ge and Mamoulis, VLDB 2012).

With all shingles ordered by ascending frequency, two similar sets must share at least one of their first few
shingles, known as the prefix. The steps are:

1. Reduce each document to its set size and the shingles it shares with others. Prune sets with too few of them.
2. Collapse equivalent sets, such as exact duplicates, which link to each other and to the same other documents.
3. Order the shingles by exact frequency, partition the sets into bounded blocks that colocate similar sets, and
   group each block's sets by size and prefix.
4. Find each group's candidate blocks using prefix and positional filtering.
5. In each resulting tile (a pair of blocks), filter the group pairs, then expand and verify their members.
6. Find the connected components of the links.

No task holds more than two blocks and document pairs are never materialized as rows, however many duplicates exist.
Counting the links among n distinct near-duplicates still takes (n / block size) ** 2 tiles. Deduplication needs no
counts, so it first pre-clusters adjacent blocks (the `clan` column), and then skips the tiles within a pre-cluster.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.shingles import shared_shingles
from touchline.llm.tables import read_documents, unique_column_name, sanitize_text
from touchline.llm.tiles import LINKS_SCHEMA, join_tile
from touchline.operators.graph import connected_components
from touchline.operators.keyed import lookup_join
from touchline.operators.ordered import with_running_total
from touchline.session import (
    materialize,
    materialize_result,
    prompt_shuffle_cleanup,
    shuffle_partitions,
)

# When sizing blocks, every set counts as at least this many shingles.
_MIN_SET_WEIGHT = 512
# Pre-clustering is worth its extra pass once a shingle appears in the prefixes of more blocks than this.
_HOT_BLOCK_THRESHOLD = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the similarity join. `block_sets` bounds the work per task and does not affect results.

    A document is represented as its set of `width`-word shingles. Words are split on ASCII whitespace and A to Z
    are lowercased; a document with fewer words is a single shingle. Two documents are linked if their Jaccard
    similarity is at least `threshold`, compared exactly. Shingles are identified by 64-bit hashes.
    """

    threshold: Fraction | float = 0.75
    width: int = 5
    block_sets: int = 512

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or min(self.width, self.block_sets) < 1:
            raise ValueError(
                "threshold must lie above 0 and at most at 1, and the sizes must be positive"
            )
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator()
        )


def similarity_classes(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    count_links: bool = True,
) -> DataFrame:
    """Return one row per document: its integer id, `n_shingles`, `component_id` and, with `count_links`, `n_links`.

    Skipping the counts gives the same classes, and is far cheaper when a text has many distinct near-duplicates.

    `component_id` is the minimum id in the document's connected component. A null, empty or blank text has no
    shingles and no links; texts are never truncated. Every row counts as a document, including duplicate rows
    and rows with a null or duplicate id. No other column is read, and empty input returns no rows.
    """
    texts = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    _, classes = _cluster_documents(texts, "node", "id", "text", config, count_links)
    component_id = F.col("first.id").alias("component_id")
    result = classes.select(
        F.col("id").alias(id_column), "n_shingles", component_id, "n_links"
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each of the `similarity_classes`, preserving all columns."""
    node = unique_column_name(documents, "node")
    keyed, classes = _cluster_documents(
        documents, node, id_column, text_column, config, count_links=False
    )
    duplicate_keys = classes.where("node != first.node").select(
        F.col("node").alias(node)
    )
    # Materializing the keys gives Spark their size, so it can broadcast them if small and avoid shuffling the texts.
    return keyed.join(materialize(duplicate_keys), node, "left_anti").drop(node)


def _cluster_documents(
    documents: DataFrame,
    node: str,
    id_column: str,
    text_column: str,
    config: SimilarityConfig,
    count_links: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return the documents with a unique key in the new column `node`, and the similarity class of each key."""
    lengths = documents.select(
        F.col(id_column).alias("id"), F.octet_length(text_column).alias("length")
    )
    n_rows, n_distinct_ids, text_bytes = lengths.agg(
        F.count("*"), F.count_distinct("id"), F.sum("length")
    ).first()
    if n_rows == n_distinct_ids:
        keyed = documents.withColumn(node, F.col(id_column).cast("bigint"))
    else:
        # Materialize the surrogate keys so they stay stable across task retries.
        keyed = materialize(documents.withColumn(node, F.monotonically_increasing_id()))

    def build_classes() -> DataFrame:
        texts = keyed.select(
            node, F.col(id_column).cast("bigint"), sanitize_text(text_column)
        ).toDF("node", "id", "text")
        shingled = shared_shingles(texts, config.width, text_bytes or 0)
        profiles = materialize(_with_equivalence_keys(shingled, config.threshold))
        links = _find_links(
            materialize(_build_ordered_sets(profiles, config.threshold)),
            config,
            count_links,
        )
        return _assign_classes(
            profiles.drop("shared").join(texts.select("node", "id"), "node"), links
        )

    with prompt_shuffle_cleanup(documents.sparkSession):
        return keyed, materialize_result(documents.sparkSession, build_classes)


def _with_equivalence_keys(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Add `twins`, a 128-bit equivalence key, and set `shared` to null where it is too small for any link.

    Sets with the same size and shared shingles are equally similar to every other set. They are equivalent if
    they also link to each other; their overlap is exactly those shared shingles.
    """
    n_shared = F.size("shared").cast("bigint")
    size = F.col("size")
    may_link = (size > 0) & (n_shared >= _min_overlap(size, threshold))
    is_collapsible = may_link & (
        n_shared >= _min_overlap(2 * size - n_shared, threshold)
    )
    key_columns = size, "shared", F.when(~is_collapsible, F.col("node"))
    equivalence_key = F.struct(
        *(
            F.xxhash64(F.lit(seed), *key_columns).alias(f"half_{seed}")
            for seed in (0, 1)
        )
    )
    return sets.withColumns(
        {"twins": equivalence_key, "shared": F.when(may_link, F.col("shared"))}
    )


def _build_ordered_sets(profiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Deduplicate linkable sets by equivalence key, adding a `copies` count and the `shingles`, rarest first."""
    grouped = profiles.where(F.isnotnull("shared")).groupBy("twins", "size")
    sets = grouped.agg(
        F.min("node").alias("node"),
        F.count("*").alias("copies"),
        F.first("shared").alias("shared"),
    )
    sets = materialize(sets.drop("twins"))
    postings = sets.select("node", F.explode("shared").alias("shingle"))
    frequencies = postings.groupBy("shingle").count().where("count > 1")
    ordered_shingles = F.sort_array(
        F.collect_list(F.struct("count", "shingle"))
    ).shingle.alias("shingles")
    ordered_sets = (
        lookup_join(postings, frequencies, ["shingle"], "inner")
        .groupBy("node")
        .agg(ordered_shingles)
    )
    return ordered_sets.join(sets.drop("shared"), "node").where(
        _prefix_length(threshold) > 0
    )


def _find_links(
    sets: DataFrame, config: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Run `join_tile` over the candidate tiles. Without `count_links`, only connectivity is guaranteed."""
    groups = _prefix_groups(sets.withColumn("clan", F.lit(None).cast("bigint")), config)
    postings = _block_postings(groups, config.threshold)
    if (
        count_links
        or postings.groupBy("shingle")
        .count()
        .where(F.col("count") > _HOT_BLOCK_THRESHOLD)
        .isEmpty()
    ):
        return _join_tiles(groups, _candidate_blocks(postings), config.threshold)

    adjacent_blocks = groups.selectExpr(
        "group", "explode(array(block - 1, block + 1)) AS other"
    )
    local_links = _join_tiles(groups, adjacent_blocks, config.threshold)
    members = materialize(
        connected_components(local_links.selectExpr("node AS a", "root AS b")).toDF(
            "node", "clan"
        )
    )
    preclusters = (
        members.groupBy("clan").count().where(F.col("count") > config.block_sets)
    )
    groups = _prefix_groups(
        sets.join(
            lookup_join(members, preclusters, ["clan"], "left_semi"), "node", "left"
        ),
        config,
    )
    candidates = _candidate_blocks(_block_postings(groups, config.threshold))
    return local_links.unionByName(_join_tiles(groups, candidates, config.threshold))


def _prefix_groups(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per `block`, `clan`, `size` and `prefix`, with its `members`.

    Blocks are contiguous ranges of the sets, sorted by two MinHashes of their more frequent shingles. This keeps
    most near-duplicates in the same few blocks. A group too large for one block is split like any other range.
    """
    prefix_length = _prefix_length(config.threshold)
    sets = sets.withColumns(
        {
            "prefix": F.slice("shingles", 1, prefix_length),
            "n_shared": F.size("shingles"),
        }
    )
    common = F.slice("shingles", prefix_length, F.col("n_shared"))
    hashes = {
        "least": F.array_min(common),
        "greatest": F.array_max(common),
        "kin": F.xxhash64("size", "prefix"),
    }
    weighted = sets.withColumns(
        {**hashes, "weight": F.greatest("n_shared", F.lit(_MIN_SET_WEIGHT))}
    )
    sort_columns = ["clan", *hashes, "node"]
    cumulative = with_running_total(
        weighted.select(*sort_columns, "weight"), sort_columns, "weight", "so_far"
    )
    blocks = cumulative.selectExpr(
        "node", f"(so_far - weight) div {config.block_sets * _MIN_SET_WEIGHT} AS block"
    )
    grouped = sets.join(blocks, "node").groupBy(
        "block", "clan", "size", "prefix", "n_shared"
    )
    members = F.collect_list(F.struct("node", "copies", "shingles")).alias("members")
    return materialize(grouped.agg(F.min("node").alias("group"), members))


def _block_postings(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index of prefix shingles per block and `party` (a pre-cluster, or the rest of the block).

    The overlap of two sets is bounded by the number of shingles from their first shared position onward. This
    positional filter gives each position a `reach`: the largest candidate size that can still meet the threshold.
    """
    size_per_overlap = (1 + threshold) / threshold
    reach = F.expr(
        f"(n_shared - place) * {size_per_overlap.numerator}L div {size_per_overlap.denominator} - size"
    )
    party = F.expr("coalesce('clan ' || clan, 'block ' || block) AS party")
    postings = groups.select(
        "*", party, F.posexplode("prefix").alias("place", "shingle")
    )
    aggregated = postings.groupBy("shingle", "block", "party").agg(
        F.min("size").alias("smallest"),
        F.max(reach).alias("reach"),
        F.sort_array(F.collect_list("group")).alias("groups"),
    )
    return materialize(aggregated)


def _candidate_blocks(postings: DataFrame) -> DataFrame:
    """Return the `other` blocks in which each `group` may match a set with a different `party`.

    The join pairs `party` values before expanding to blocks, so blocks of the same pre-cluster are never paired.
    """
    right = postings.selectExpr(
        "shingle",
        "party AS rival",
        "block AS other",
        "smallest AS size",
        "reach AS room",
    )
    right_keys = right.select("shingle", "rival").distinct()
    left = postings.join(right_keys, "shingle").where("party != rival")
    pairs = left.join(right, ["shingle", "rival"]).where(
        "block != other AND smallest <= room AND size <= reach"
    )
    group_ids = F.array_distinct(F.flatten(F.collect_set("groups"))).alias("visitors")
    return (
        pairs.groupBy("block", "other")
        .agg(group_ids)
        .select(F.explode("visitors").alias("group"), "other")
    )


def _join_tiles(groups: DataFrame, visits: DataFrame, threshold: Fraction) -> DataFrame:
    """Replicate each group to its own block's tile and one per candidate block in `visits`, then join each tile."""
    visits = visits.unionByName(groups.select("group", F.col("block").alias("other")))
    tile_key = {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    replicated = (
        groups.join(visits, "group")
        .withColumns(tile_key)
        .drop("group", "clan", "other")
    )
    tiles = replicated.repartition(
        shuffle_partitions(groups.sparkSession), *tile_key
    ).groupBy(*tile_key)
    return materialize(
        tiles.applyInArrow(lambda tile: join_tile(tile, threshold), LINKS_SCHEMA)
    )


def _assign_classes(profiles: DataFrame, links: DataFrame) -> DataFrame:
    """Propagate classes and link counts from representatives to all documents; `first` has the class's lowest id."""
    sort_key = F.struct(F.isnull("id").alias("is_unnamed"), "id", "node")
    representatives = profiles.groupBy("twins").agg(
        F.min("node").alias("node"),
        F.count("*").alias("copies"),
        F.min(sort_key).alias("least"),
    )
    components = connected_components(links.selectExpr("node AS a", "root AS b"))
    link_counts = (
        links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node")
    )
    labelled = representatives.join(link_counts, "node", "left").selectExpr(
        "twins",
        "least",
        "coalesce(component, node) AS component",
        "coalesce(links, 0) + copies - 1 AS n_links",
    )
    labelled = materialize(labelled)
    first_documents = labelled.groupBy("component").agg(F.min("least").alias("first"))
    class_lookup = lookup_join(
        labelled, first_documents, ["component"], "inner"
    ).select("twins", "first", "n_links")
    document_sizes = profiles.select(
        "node", "id", F.col("size").alias("n_shingles"), "twins"
    )
    return lookup_join(document_sizes, class_lookup, ["twins"], "inner").drop("twins")


def _min_overlap(union_size: Column, threshold: Fraction) -> Column:
    """Return the minimum overlap two sets need to link when their union has at least `union_size` shingles."""
    return F.call_function(
        "div",
        union_size * threshold.numerator + threshold.denominator - 1,
        F.lit(threshold.denominator),
    )


def _prefix_length(threshold: Fraction) -> Column:
    """Return the prefix length within `shingles`, which excludes the set's unique shingles that would sort first."""
    return (F.size("shingles") - _min_overlap(F.col("size"), threshold) + 1).cast("int")


def similarity_classes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    return similarity_classes(read_documents(spark, data_dir))
