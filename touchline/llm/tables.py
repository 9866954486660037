"""Read corpus tables from a data directory, sanitize text and generate collision-free column names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.sizing import repartition_if_small
from touchline.session import configure
from touchline.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table without enforcing a schema.

    The queries expect `documents(doc_id, text, lang)`, `embeddings(vec_id, embedding)` and
    `conversations(conv_id, turn, role, text)`.
    """
    return configure(spark).read.parquet(table_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs so that all cores are used."""
    return repartition_if_small(
        read_corpus_table(spark, data_dir, "documents"), ["doc_id"]
    )


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so all operators read text the same way."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name
