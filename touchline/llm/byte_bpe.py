"""Byte-level BPE: encode pre-tokens in padded matrices bucketed by length, and decode with a lookup table."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.batches import map_texts
from touchline.llm.ragged import Ragged, bounded_slices, lengths_to_offsets
from touchline.llm.tables import read_documents
from touchline.llm.vocabulary import (
    MAX_BATCHED_LENGTH,
    NO_MERGE,
    PAD,
    Vocabulary,
    load_rank_file,
    tokenizer_path,
)

_BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512, MAX_BATCHED_LENGTH)
# Small enough for a matrix to fit in the CPU cache.
_MATRIX_CELLS = 2**17
_DECODE_BATCH_SIZE = 2**19


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode each full text as an `array<int>` of token ids. Null or empty text gives an empty array.

    Rows are encoded independently, so duplicate rows and other columns have no effect and no shuffle is needed.
    """
    return map_texts(
        lambda texts: encode_texts(texts, vocabulary).to_lists(), text, "array<int>"
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode each list of token ids to bytes; null if the list is null or contains a null or unknown id.

    The result is binary, since a token sequence may begin or end inside a multi-byte character.
    """
    token_bytes = vocabulary.token_bytes

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for chunk in bounded_slices(
                id_lists.value_lengths().fill_null(0).to_numpy(), _DECODE_BATCH_SIZE
            ):
                yield _decode_ids(id_lists[chunk], token_bytes)

    return F.arrow_udf(decode_batches, "binary")(ids)


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> Ragged:
    split = vocabulary.pretokenizer.split(texts)
    return split.texts.substitute(
        split.words.substitute(_encode_pretokens(split.pretokens, vocabulary))
    )


def _encode_pretokens(pretokens: pa.Array, vocabulary: Vocabulary) -> Ragged:
    """Encode pre-tokens into one slot per byte, then drop unused slots. A pre-token never has more ids than bytes."""
    symbols = vocabulary.initial_symbols(pretokens)
    whole_ids = vocabulary.whole_ids(pretokens)
    starts, lengths = symbols.starts, symbols.lengths
    ids = np.full(len(symbols.values), PAD, np.int32)
    ids[starts[whole_ids != PAD]] = whole_ids[whole_ids != PAD]

    buckets = np.where(whole_ids == PAD, np.searchsorted(_BUCKET_WIDTHS, lengths), -1)
    for bucket, width in enumerate(_BUCKET_WIDTHS):
        bucket_rows = np.flatnonzero(buckets == bucket)
        columns = np.arange(width + 1)
        for batch_start in range(0, len(bucket_rows), _MATRIX_CELLS // width):
            rows = bucket_rows[batch_start : batch_start + _MATRIX_CELLS // width]
            valid_mask = columns < lengths[rows, None]
            positions = (starts[rows, None] + columns)[valid_mask]
            matrix = np.full(valid_mask.shape, PAD, np.int32)
            matrix[valid_mask] = symbols.values[positions]
            ids[positions] = _merge_rows(matrix, vocabulary)[valid_mask]

    long_rows = np.flatnonzero(buckets == len(_BUCKET_WIDTHS))
    for start, merged in zip(
        starts[long_rows], vocabulary.merge_long(symbols.take(long_rows))
    ):
        ids[start : start + len(merged)] = merged
    return Ragged(ids, symbols.offsets).where(ids != PAD)


def _merge_rows(symbols: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Repeatedly merge each row's leftmost lowest-rank pair, shrinking the matrix by one column per step.

    Rows with no merges left are moved to the output. The last column is all `PAD`, so it acts as the
    sentinel neighbour at both ends of a row.
    """
    merged, rows = np.full_like(symbols, PAD), np.arange(len(symbols))
    ranks = vocabulary.ranks(symbols, np.roll(symbols, -1, axis=1))
    while len(rows):
        width = symbols.shape[1]
        merge_pos = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(rows)), merge_pos]
        finished = min_ranks == NO_MERGE
        if finished.any():
            merged[rows[finished], :width] = symbols[finished]
            active = np.flatnonzero(~finished)
            rows, symbols, ranks, merge_pos, min_ranks = (
                arr.take(active, 0)
                for arr in (rows, symbols, ranks, merge_pos, min_ranks)
            )

        prefix_mask = np.arange(width - 1) <= merge_pos[:, None]
        symbols, ranks = (
            np.where(prefix_mask, matrix[:, :-1], matrix[:, 1:])
            for matrix in (symbols, ranks)
        )
        row_idx = np.arange(len(rows))
        new_ids = vocabulary.id_of_rank[min_ranks]
        symbols[row_idx, merge_pos] = new_ids
        ranks[row_idx, merge_pos - 1] = vocabulary.ranks(
            symbols[row_idx, merge_pos - 1], new_ids
        )
        ranks[row_idx, merge_pos] = vocabulary.ranks(
            new_ids, symbols[row_idx, merge_pos + 1]
        )
    return merged


def _decode_ids(id_lists: pa.Array, token_bytes: Ragged) -> pa.Array:
    ids = Ragged(
        id_lists.flatten().fill_null(PAD).to_numpy(),
        lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
    )
    valid_ids = ids.where((ids.values >= 0) & (ids.values < len(token_bytes)))
    is_invalid = id_lists.is_null().to_numpy(zero_copy_only=False) | (
        valid_ids.lengths < ids.lengths
    )
    return (
        valid_ids.substitute(token_bytes)
        .to_binary()
        .take(pa.array(np.arange(len(ids)), mask=is_invalid))
    )


def bpe_round_trip_query(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with the multilingual vocabulary; return token counts and both digests."""
    vocabulary = load_rank_file(
        tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    encoded_df = read_documents(spark, data_dir).select(
        "doc_id", encode("text", vocabulary).alias("ids")
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2(decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )
