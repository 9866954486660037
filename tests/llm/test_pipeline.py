"""End-to-end tests that each corpus pipeline stage is applied to the previous stage's output."""

import zlib

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, write_documents
from touchline.llm.tables import read_documents
from touchline.llm.vocabulary import tokenizer_path
from touchline.session import materialize


def test_drops_or_redacts_bad_documents_and_keeps_clean_ones(
    spark, tmp_path, data_root
):
    table = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pydict()
    words = max(table["text"], key=len).split()[::-1]
    clean = " ".join(words[:400])
    other = " ".join(words[400:600])
    # The password is a dummy test value.
    injected_texts = [
        clean,
        clean,
        f"{clean} one more",
        f"{other} password = made-up-4711 end",
        "1234 !!",
        None,
    ]
    ids = [*table["doc_id"], *range(1000, 1006)]
    data_dir = write_documents(
        tmp_path, table["text"] + injected_texts, ids, table["lang"] + [None] * 6
    )

    token_counts = dict(
        corpus_pipeline.run(spark, data_dir).groupBy("doc_id").sum("length").collect()
    )
    tokenizer = Tokenizer.from_file(str(tokenizer_path("byte_bpe_50k.json")))
    expected_texts = {1000: clean, 1003: f"{other} password = [REDACTED] end"}
    assert {
        doc_id: count for doc_id, count in token_counts.items() if doc_id >= 1000
    } == {
        doc_id: len(tokenizer.encode(text).ids) + 1
        for doc_id, text in expected_texts.items()
    }
    assert len(token_counts) > 0.8 * len(ids)


def test_sequences_contain_token_ids_of_redacted_text(spark, tmp_path):
    # The text and its password are dummy test values.
    text = " ".join(f"word{i}" for i in range(700)) + " password = "
    data_dir = write_documents(tmp_path, [f"{text}made-up-4711"], langs=["en"])
    sequences = corpus_pipeline.run(spark, data_dir).orderBy("start").collect()
    expected = (
        Tokenizer.from_file(str(tokenizer_path("byte_bpe_50k.json")))
        .encode(f"{text}[REDACTED]")
        .ids
    )
    assert np.frombuffer(b"".join(row.ids for row in sequences), "<u4").tolist() == [
        *expected,
        0,
    ]
    assert all(
        (len(row.ids), zlib.crc32(row.ids)) == (4 * row.length, row.ids_crc32)
        for row in sequences
    )


def test_stages_preserve_schema_with_edge_case_rows(spark, tmp_path):
    ids = [None if i % 5 == 0 else i // 2 for i in range(len(EDGE_CASE_TEXTS))]
    data_dir = write_documents(
        tmp_path, EDGE_CASE_TEXTS, ids, ["en", None, "en"] * (len(ids) // 3)
    )
    docs_df = read_documents(spark, data_dir).withColumns(
        dict.fromkeys(["node", "label", "redacted", "length"], F.lit(1))
    )
    expected_dtypes, row_counts = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        row_counts.append(docs_df.count())
    assert row_counts[:3] == [11, 10, 10] and docs_df.where("start = 0").count() == 10


def test_cli_handles_empty_table(spark, tmp_path):
    corpus_pipeline.main(
        [
            "--data",
            write_documents(tmp_path, []),
            "--output",
            str(tmp_path / "sequences"),
        ],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "sequences")).collect() == []
