"""Pack documents by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", NeurIPS 2024).

A document of 2,600 tokens becomes sequences of 1024, 1024, 512, 32 and 8. Batches are sampled from buckets of
equal-length sequences, so no padding is needed and no sequence crosses a document boundary.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.batches import chunk_slices
from touchline.llm.byte_bpe import encode_texts
from touchline.llm.ragged import Ragged, lengths_to_offsets
from touchline.llm.tables import read_documents, sanitize_text
from touchline.llm.vocabulary import Vocabulary, load_tokenizer_file, tokenizer_path
from touchline.operators.ordered import with_row_numbers
from touchline.session import materialize

_SEQUENCE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"
)


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    max_length: int = 1024,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    store_as: Callable[[Column], Column] | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into sequences whose lengths are powers of two.

    Returns one row per sequence: `doc_id`, `start` (token offset in the document), `length`, `ids` (little-endian
    uint32 values, transformed by `store_as` before the sort if given), `doc_tokens` and `sequence_id`.
    Sequence ids start at 0 and are assigned by bucket, longest first, in a deterministic pseudo-random order
    within each bucket. If `folder` is given, the sequences are written to files there in that order.

    A null or empty text yields one sequence containing only `end_id`. Texts are never truncated. Rows with null
    or duplicate ids are packed normally, no other columns are read, and empty input yields no sequences.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    # The sort keeps three copies of the ids on disk at once, so use uint16 when it does not affect the output.
    use_uint16 = (
        not (store_as or folder)
        and len(vocabulary.token_bytes) <= 2**16
        and 0 <= end_id < 2**16
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                tokens = encode_texts(batch["text"][chunk], vocabulary)
                yield _split_into_sequences(
                    batch["doc_id"][chunk],
                    tokens,
                    max_length,
                    end_id,
                    "<u2" if use_uint16 else "<u4",
                )

    texts = documents.select(
        F.col(id_column).cast("bigint").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    sequences = texts.mapInArrow(tokenize_and_split, _SEQUENCE_SCHEMA)
    if store_as:
        sequences = sequences.withColumn("ids", store_as(F.col("ids")))
    # The sequences are materialized below: a sort reads its input twice, and tokenizing is by far the costliest step.
    sort_columns = {"bucket": -F.col("length"), "draw": F.xxhash64("doc_id", "start")}
    sort_keys = [*sort_columns, *sequences.columns]
    if not store_as:
        # Spark collects a sample of the sort keys, so break ties on a checksum instead of the full ids.
        sort_columns["checksum"], sort_keys[sort_keys.index("ids")] = (
            F.crc32("ids"),
            "checksum",
        )
    numbered = with_row_numbers(
        materialize(sequences).withColumns(sort_columns), sort_keys, folder
    )
    if use_uint16:
        numbered = numbered.withColumn(
            "ids", F.arrow_udf(_widen_to_uint32, "binary")("ids")
        )
    return numbered.select(
        *sequences.columns, (F.col("row_no") - 1).alias("sequence_id")
    )


def _widen_to_uint32(ids: pa.Array) -> pa.Array:
    id_bytes = Ragged.of_bytes(ids)
    return Ragged(
        id_bytes.values.view("<u2").astype("<u4"), id_bytes.offsets // 2
    ).to_binary()


def _split_into_sequences(
    doc_ids: pa.Array, tokens: Ragged, max_length: int, end_id: int, dtype: str
) -> pa.RecordBatch:
    """Split each document into `max_length` sequences, plus one sequence per set bit of the remaining length."""
    ids = np.insert(tokens.values, tokens.offsets[1:], end_id).astype(dtype)
    doc_lengths = tokens.lengths + 1
    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    counts = doc_lengths[:, None] // bucket_lengths
    counts[:, 1:] &= 1
    lengths = np.repeat(np.tile(bucket_lengths, len(doc_lengths)), counts.ravel())
    doc_indices = np.repeat(np.arange(len(doc_lengths)), counts.sum(axis=1))
    sequences = Ragged(ids, lengths_to_offsets(lengths))
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": sequences.starts - lengths_to_offsets(doc_lengths)[doc_indices],
            "length": lengths,
            "ids": sequences.to_binary(),
            "doc_tokens": doc_lengths[doc_indices],
        }
    )


def training_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequences: the `packing_manifest` columns followed by the token `ids`."""
    sequences = _pack_with_bpe(documents, tokenizer_dir)
    manifest_columns = [
        F.crc32("ids").alias("ids_crc32") if name == "ids" else name
        for name in sequences.columns
    ]
    return sequences.select(*manifest_columns, "ids")


def packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Map each document segment to its sequence, with a checksum of its ids. Each fills its sequence from offset 0."""
    return _pack_with_bpe(documents, tokenizer_dir, store_as=F.crc32).withColumnRenamed(
        "ids", "ids_crc32"
    )


def _pack_with_bpe(
    documents: DataFrame,
    tokenizer_dir: str | None,
    store_as: Callable[[Column], Column] | None = None,
) -> DataFrame:
    vocabulary = load_tokenizer_file(tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    return pack_documents(documents, vocabulary, store_as=store_as).withColumn(
        "offset", F.lit(0).cast("bigint")
    )


def packed_sequences_query(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    return packing_manifest(read_documents(spark, data_dir), tokenizer_dir)
