"""Compare query results with their plain-SQL definitions, as multisets of typed rows."""

import contextlib
import io
import math
from collections import Counter
from collections.abc import Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.definitions import definition_sql, sql_files
from touchline.schemas import SCHEMAS


def run_definition(
    name: str, data_dir: Path | str, files: Mapping[str, Path] | None = None
) -> pa.Table:
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(definition_sql(name, files or sql_files())).to_arrow_table()


def assert_tables_equal(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    tables = [
        _normalize_types(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    ]
    actual_schema, expected_schema = (
        [(field.name, str(field.type)) for field in table.schema] for table in tables
    )
    assert actual_schema == expected_schema
    actual_rows, expected_rows = (
        Counter(zip(*[column.to_pylist() for column in table.columns]))
        for table in tables
    )
    extra, missing = (
        sorted(rows.elements(), key=_sort_key)
        for rows in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    assert len(extra) == len(missing), f"surplus {extra[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan. Once the DataFrame has been collected, this is the final adaptive (AQE) plan."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def _normalize_types(table: pa.Table) -> pa.Table:
    def normalize_type(dtype: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(dtype):
            return pa.timestamp("us")
        return (
            pa.string()
            if pa.types.is_large_string(dtype) or pa.types.is_string_view(dtype)
            else dtype
        )

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
