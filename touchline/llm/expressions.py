"""Helpers for operators that are written as column expressions."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark would otherwise re-evaluate it per element in a lambda."""
    return F.transform(F.array(value), body)[0]


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are less than `value`, using binary search."""
    bits = F.sequence(
        F.log2(F.size(sorted_array) + 1.5).cast("int"), F.lit(0), F.lit(-1)
    )

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    return F.aggregate(bits, F.lit(0), search_step)


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal that is a single plan node regardless of its length. Pass structs as dicts."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def uniform_draw(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2**53
