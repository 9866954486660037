"""From raw documents to training sequences: identify languages, drop near duplicates, redact secrets, pack.

Each stage is a function of `(spark, docs, sf_dir)`. All but the last preserve the `documents` schema.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from touchline.llm.language import fit_language_model, filter_by_language
from touchline.llm.packing import training_sequences
from touchline.llm.secret_scan import redact_secrets
from touchline.llm.similarity_join import drop_near_duplicates
from touchline.llm.tables import read_documents
from touchline.session import LoopState, build_session, configure


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the documents' labels and drop documents where no language covers half the words.

    Null texts and texts with no letters are also dropped. Documents with a null label are filtered like any other.
    """
    configure(spark)
    return filter_by_language(docs, fit_language_model(docs))


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each group of exact and near duplicates. Texts with no words are all kept."""
    configure(spark)
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update `n_chars`. No rows are dropped, and documents without secrets are unchanged."""
    configure(spark)
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into unpadded sequences of up to 1024 tokens and return them with their token ids."""
    configure(spark)
    return training_sequences(docs)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", drop_duplicates),
    ("secret_scan", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each result is written as Parquet and read by the next stage."""
    docs = read_documents(spark, sf_dir)
    state = LoopState()
    for _, stage in STAGES:
        docs = state.advance(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="a folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new Parquet folder for the sequences"
    )
    args = parser.parse_args(argv)
    run(spark or build_session("corpus-pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
