"""Order-dependent operators that avoid moving a whole table or hot key into a single partition.

All of them build on one distributed sort that is written to files. A row's global number is its index within
its file plus the row counts of the preceding files, and a hot key's history can be split at any such number.
"""

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from touchline.operators.keyed import ascending
from touchline.operators.sizing import is_hot
from touchline.session import hot_key_rows, scratch_folder, shuffle_partitions


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_dir: str | None = None
) -> DataFrame:
    """Add a consecutive, 1-based `row_no`, sorted ascending by `order_by`.

    If `output_dir` is given, the sorted rows are kept there as Parquet files whose names follow the sort order.
    """
    return _assign_row_numbers(df, order_by, output_dir)[0]


def with_running_total(
    df: DataFrame, order_by: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Add the inclusive cumulative sum of the integer `value_column`, sorted ascending by `order_by`."""
    sorted_df = _write_sorted_files(df, order_by)
    file_offset, _ = _compute_file_offsets(sorted_df, F.sum(value_column))
    window = (
        Window.partitionBy("file_no")
        .orderBy("file_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sorted_df.select(
        *df.columns,
        (file_offset + F.sum(value_column).over(window)).alias(output_column),
    )


def slice_histories(
    df: DataFrame, key: str, order_by: Sequence[str], overlap: int = 0
) -> tuple[DataFrame, WindowSpec]:
    """Split each hot key's ordered rows into consecutive slices; every other key forms a single slice.

    Return the DataFrame and a window partitioned by slice. Two columns describe the slices: `slice_no`
    increases along a key's history, and `borrowed` flags the `overlap` preceding rows that are copied to
    the start of each slice.
    """
    spark = df.sparkSession
    slice_defaults = {
        "row_no": F.lit(0),
        "slice_no": F.lit(0),
        "borrowed": F.lit(False),
    }
    is_hot_key = is_hot(df, key)
    if is_hot_key is None:
        return df.withColumns(slice_defaults), Window.partitionBy(key).orderBy(
            *ascending(order_by)
        )

    numbered, row_count = _assign_row_numbers(df.where(is_hot_key), [key, *order_by])
    slice_size = max(
        hot_key_rows(spark) // 4, row_count // (4 * shuffle_partitions(spark)), 1
    )
    slice_no = F.expr(
        f"explode(sequence(row_no div {slice_size}, (row_no + {overlap}) div {slice_size}))"
    )
    sliced = numbered.withColumn("slice_no", slice_no).withColumn(
        "borrowed", F.expr(f"slice_no > row_no div {slice_size}")
    )
    window = Window.partitionBy(key, "slice_no").orderBy(
        *ascending([*order_by, "row_no"])
    )
    return df.where(~is_hot_key).withColumns(slice_defaults).unionByName(sliced), window


def with_lookback(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    lookback_rows: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window columns that read at most `lookback_rows` preceding rows per key, sorted ascending by `order_by`.

    `build_columns` receives the ordered window. The result is equivalent to using a window partitioned by `key`.
    """
    sliced, window = slice_histories(df, key, order_by, overlap=lookback_rows)
    return (
        sliced.withColumns(build_columns(window))
        .where("NOT borrowed")
        .drop("row_no", "slice_no", "borrowed")
    )


def _assign_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_dir: str | None = None
) -> tuple[DataFrame, int]:
    sorted_df = _write_sorted_files(df, order_by, output_dir)
    file_offset, row_count = _compute_file_offsets(sorted_df, F.count("*"))
    return (
        sorted_df.select(
            *df.columns, (file_offset + F.col("file_row") + 1).alias("row_no")
        ),
        row_count,
    )


def _write_sorted_files(
    df: DataFrame, order_by: Sequence[str], output_dir: str | None = None
) -> DataFrame:
    """Write one sorted file per shuffle partition and read the files back with `file_no` and `file_row`."""
    spark = df.sparkSession
    output_dir = output_dir or f"{scratch_folder(spark, 'sorted')}/rows"
    # Break ties on the input partition ID so that large runs of equal sort keys are split too. Unlike a
    # random salt, it is deterministic across task retries.
    partitioned = df.withColumn("origin", F.spark_partition_id()).repartitionByRange(
        *ascending([*order_by, "origin"])
    )
    sorted_df = partitioned.drop("origin").sortWithinPartitions(*ascending(order_by))
    sorted_df.write.option("maxRecordsPerFile", 0).parquet(output_dir)
    file_no = "cast(substring_index(substring_index(_metadata.file_name, '-', 2), '-', -1) AS int) AS file_no"
    return (
        spark.read.schema(df.schema)
        .parquet(output_dir)
        .selectExpr("*", file_no, "_metadata.row_index AS file_row")
    )


def _compute_file_offsets(sorted_df: DataFrame, agg_expr: Column) -> tuple[Column, int]:
    """Return a column with the total of `agg_expr` over all preceding files, and the grand total.

    Collects one value per file to the driver.
    """
    totals = dict(sorted_df.groupBy("file_no").agg(agg_expr).collect())
    per_file = [
        totals.get(file_no) or 0 for file_no in range(max(totals, default=0) + 1)
    ]
    offsets = list(itertools.accumulate(per_file, initial=0))
    return (
        F.expr(f"array({', '.join(f'{total}L' for total in offsets)})[file_no]"),
        offsets[-1],
    )
