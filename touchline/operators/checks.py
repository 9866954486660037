"""Declarative data quality checks: not null, unique, accepted values and relationships.

Each `check_*` function returns the failures of one check, so an empty result means it passed.
`evaluate_checks` counts the failures of multiple checks in a single query.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.keyed import lookup_join


@dataclass(frozen=True)
class Check:
    """A data quality check on one column.

    `accepted` applies to accepted-values checks, and `parent` (model, column) to relationship checks.
    """

    model: str
    column: str
    name: str
    accepted: tuple[str, ...] = ()
    parent: tuple[str, str] | None = None

    def __post_init__(self):
        if self.name not in _FAILURES_PER_VALUE:
            raise ValueError(f"unknown check {self.name!r}")


# SQL for a value's failure count, given its occurrences (`reported`) and whether it exists in the parent model.
_FAILURES_PER_VALUE = {
    "not_null": "reported",
    "unique": "if(reported > 1, 1, 0)",
    "accepted_values": "least(reported, 1)",
    "relationships": "if(in_parent, 0, reported)",
}


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in `columns`, with the failing column in `column_name`."""
    null_columns = ", ".join(f"if({name} IS NULL, '{name}', NULL)" for name in columns)
    failing = df.where(" OR ".join(f"{name} IS NULL" for name in columns))
    return failing.withColumn(
        "column_name", F.expr(f"explode(array_compact(array({null_columns})))")
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return each non-null duplicate as `repeated_value`, with its number of `occurrences`."""
    values = df.select(F.col(column).alias("repeated_value")).where(
        "repeated_value IS NOT NULL"
    )
    return (
        values.groupBy("repeated_value")
        .agg(F.count("*").alias("occurrences"))
        .where("occurrences > 1")
    )


def check_accepted_values(
    df: DataFrame, column: str, accepted: Sequence[str]
) -> DataFrame:
    """Return each non-null value not in `accepted` as `bad_value`, with its number of `occurrences`."""
    invalid = df.where(~F.col(column).isin(*accepted))
    return invalid.groupBy(F.col(column).alias("bad_value")).agg(
        F.count("*").alias("occurrences")
    )


def check_relationships(
    df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return rows whose non-null foreign key has no match in `parent_df`."""
    parent_keys = parent_df.select(F.col(parent_column).alias(column)).distinct()
    return lookup_join(
        df.where(F.isnotnull(column)), parent_keys, [column], "left_anti"
    )


def enforce_required(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add not-null assertions so that writing the result fails if any of `columns` contains a null."""
    guard = "coalesce({0}, raise_error('required column {0} is null'))"
    return df.withColumns({name: F.expr(guard.format(name)) for name in columns})


def evaluate_checks(
    models: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return one row per check with its status and the number of rows its `check_*` function would return.

    Each model is scanned once for the values its checks need. A single aggregation over (check, value)
    then evaluates all checks, with duplicate values partially aggregated before the shuffle. If two
    models share a DataFrame, their equivalent checks are evaluated only once.
    """
    spark = next(iter(models.values())).sparkSession
    canonical_names = {id(df): name for name, df in models.items()}
    check_groups = defaultdict(list)
    for check in checks:
        parent = check.parent and (
            canonical_names[id(models[check.parent[0]])],
            check.parent[1],
        )
        check_groups[
            replace(
                check, model=canonical_names[id(models[check.model])], parent=parent
            )
        ].append(check)
    checks = list(check_groups)
    # A zero-failure placeholder row keeps each check in the result even when it has no input rows.
    placeholders = spark.range(len(checks), numPartitions=1).selectExpr(
        "cast(id AS int) AS check_no",
        "cast(NULL AS string) AS value",
        "true AS in_parent",
    )
    scans = [
        df.select(F.inline(F.array(*input_columns))).where("check_no IS NOT NULL")
        for name, df in models.items()
        if (input_columns := _check_input_columns(name, checks))
    ]
    value_counts = (
        reduce(DataFrame.unionByName, scans, placeholders)
        .groupBy("check_no", "value")
        .agg(
            F.expr("count_if(NOT in_parent) AS reported"),
            F.expr("bool_or(in_parent) AS in_parent"),
        )
    )
    cases = " ".join(
        f"WHEN {check_no} THEN {_FAILURES_PER_VALUE[check.name]}"
        for check_no, check in enumerate(checks)
    )
    totals = value_counts.groupBy("check_no").agg(
        F.expr(f"sum(CASE check_no {cases} END) AS failures")
    )
    format_label = "array('{0.model}', '{0.column}', '{0.name}')".format
    labels = ", ".join(
        f"array({', '.join(map(format_label, group))})"
        for group in check_groups.values()
    )
    return totals.selectExpr(
        f"explode(array({labels})[check_no]) AS label", "failures"
    ).selectExpr(
        "label[0] AS model",
        "label[1] AS column_name",
        "label[2] AS check_name",
        "failures",
        "if(failures = 0, 'pass', 'fail') AS status",
    )


def _check_input_columns(model: str, checks: Sequence[Check]) -> list[Column]:
    """Build (check_no, value, in_parent) structs for the checks that test `model` or use it as their parent."""
    format_struct = (
        "struct({} AS check_no, cast({} AS string) AS value, {} AS in_parent)".format
    )
    input_columns = []
    for check_no, check in enumerate(checks):
        struct_sql = format_struct(check_no, check.column, False)
        if check.model == model and check.name == "accepted_values":
            input_columns.append(
                F.when(~F.col(check.column).isin(*check.accepted), F.expr(struct_sql))
            )
        elif check.model == model:
            null_predicate = "IS NULL" if check.name == "not_null" else "IS NOT NULL"
            input_columns.append(
                F.expr(
                    f"CASE WHEN {check.column} {null_predicate} THEN {struct_sql} END"
                )
            )
        if check.parent and check.parent[0] == model:
            input_columns.append(F.expr(format_struct(check_no, check.parent[1], True)))
    return input_columns
