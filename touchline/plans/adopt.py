"""Bootstrap a warehouse by importing raw tables from an existing relational database."""

from pyspark.sql import DataFrame

from touchline.plans.warehouse import Warehouse
from touchline.sources.database import Database


def import_raw_table(
    warehouse: Warehouse,
    table_name: str,
    database: Database,
    source_table: str,
    partition_column: str,
) -> DataFrame:
    """Copy `source_table` from the database into the raw table `table_name` and return the stored rows.

    The target table must be new. Columns are matched by position and cast, so their names and integer
    widths in the source do not matter.
    """
    table = warehouse.table(table_name)
    if table.history or table.version():
        raise ValueError(
            f"{table_name} is in use already; importing into it could store a key twice."
        )
    target_dtypes = table.read().dtypes
    df = database.read(warehouse.spark, source_table, partition_column).toDF(
        *[column for column, _ in target_dtypes]
    )
    return table.append(
        df.selectExpr(
            *[
                f"cast({column} AS {dtype}) AS {column}"
                for column, dtype in target_dtypes
            ]
        ),
        0,
    )
