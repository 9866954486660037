"""Read the input tables of a data folder, where each is stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from touchline.schemas import SCHEMAS
from touchline.session import configure


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table by name, using an explicit schema to avoid a schema inference job."""
    return (
        configure(spark).read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    )
