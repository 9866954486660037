"""Deduplicate, join and rank rows by key.

Each operator either reduces a key's rows map-side or lets adaptive query execution (AQE) split the
key, so a skewed key does not cause a straggler task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.session import materialize, shuffle_partitions

_COPIES_PER_CHUNK = 10_000


def ascending(columns: Sequence[str]) -> list[Column]:
    """Return the library's standard sort order: ascending, nulls last, strings by code point."""
    return [F.asc_nulls_last(name) for name in columns]


def descending(columns: Sequence[str]) -> list[Column]:
    """Return the exact reverse of `ascending`: descending, nulls first."""
    return [F.desc_nulls_first(name) for name in columns]


def is_one_of(column: str, values: Sequence[int | str]) -> Column:
    """Build an IN predicate that scales to thousands of values, is never null and supports Parquet pushdown."""
    # A single SQL string needs only one JVM call, and hex-encoded values need no escaping.
    literals = (
        f"string(X'{value.encode().hex()}')" if isinstance(value, str) else f"{value}L"
        for value in values
    )
    return F.expr(
        f"{column} IS NOT NULL AND {column} IN ({', '.join(literals)})"
        if values
        else "false"
    )


def top_rows_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Keep the first `limit` rows per key, sorted by `order_by`, and add a 1-based row number as `place`.

    Spark plans this as a partial group limit before the shuffle, so each task emits at most `limit` rows
    per key regardless of how many it reads.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(f"place <= {limit}")


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row when sorted ascending by `order_by`."""
    return top_rows_per_key(df, keys, ascending(order_by), 1).drop("place")


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the last row when sorted ascending by `order_by`."""
    return top_rows_per_key(df, keys, descending(order_by), 1).drop("place")


def new_rows_by_key(
    batch_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `batch_df` whose key is not in `existing_df`. Keys containing a null never match."""
    return batch_df.join(existing_df.select(*keys).distinct(), list(keys), "left_anti")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table with one or a few rows per key, using null-safe equality.

    Spark broadcasts the lookup table only if it considers it small enough. Otherwise the null-safe
    condition forces a new shuffle on both sides, even for a table just grouped by the join keys. That is
    the only plan shape in which AQE's skew join optimisation splits a hot key across tasks.
    """
    key_aliases = {key: f"lookup_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    scores: Sequence[str],
    output_column: str,
    is_hot_key: Column | None,
) -> DataFrame:
    """Add each row's rank within its key by descending `scores`. Ties share a rank and leave gaps, as in SQL RANK.

    `is_hot_key` is the predicate from `sizing.is_hot` that matches keys too large for one task. For those keys,
    only the distinct scores are sorted; the rows stay distributed and get their rank through a lookup join.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, scores))
    if is_hot_key is None:
        return df.withColumn(output_column, F.rank().over(window).cast("bigint"))
    df = materialize(df)
    score_counts = df.where(is_hot_key).groupBy(*keys, *scores).count()
    ranks = score_counts.select(
        *keys,
        *scores,
        (F.sum("count").over(window) - F.col("count") + 1).alias(output_column),
    )
    return with_rank(df.where(~is_hot_key), keys, scores, output_column, None).union(
        lookup_join(df.where(is_hot_key), ranks, [*keys, *scores])
    )


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row by the count in `count_column`, which must be positive, splitting large counts across tasks."""
    chunk_starts = F.expr(
        f"explode(sequence(0, {count_column} - 1, {_COPIES_PER_CHUNK}))"
    )
    copies = F.expr(
        f"explode(sequence(1, least({count_column} - piece_start, {_COPIES_PER_CHUNK})))"
    )
    # Chunks are small until they are exploded, so AQE must not coalesce their partitions.
    num_partitions = shuffle_partitions(df.sparkSession)
    chunks = df.withColumn("piece_start", chunk_starts).repartition(
        num_partitions, *df.columns, "piece_start"
    )
    return chunks.withColumn("copy_no", copies).drop(
        count_column, "piece_start", "copy_no"
    )
