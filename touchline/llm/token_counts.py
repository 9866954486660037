"""Count tokens using vectorized BPE merges over ragged arrays, without materializing each text's token ids."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.batches import map_texts
from touchline.llm.ragged import Ragged, lengths_to_offsets
from touchline.llm.tables import read_documents
from touchline.llm.vocabulary import (
    MAX_BATCHED_LENGTH,
    NO_MERGE,
    PAD,
    Vocabulary,
    load_tokenizer_file,
    tokenizer_path,
)


def token_count(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return the number of tokens in each text, without truncation or added BOS/EOS tokens.

    A null or empty text has zero tokens, and a special token inside a text counts as one. Rows are counted
    independently, so duplicate rows and other columns have no effect and no shuffle is needed.
    """
    return map_texts(
        lambda texts: pa.array(count_tokens(texts, vocabulary)), text, "bigint"
    )


def count_tokens(texts: pa.Array, vocabulary: Vocabulary) -> np.ndarray:
    split = vocabulary.pretokenizer.split(texts)
    symbols = vocabulary.initial_symbols(split.pretokens)
    needs_merge = vocabulary.whole_ids(split.pretokens) == PAD
    batched_rows = np.flatnonzero(needs_merge & (symbols.lengths <= MAX_BATCHED_LENGTH))
    long_rows = np.flatnonzero(needs_merge & (symbols.lengths > MAX_BATCHED_LENGTH))

    counts = np.ones(len(symbols), np.int64)
    counts[batched_rows] = _count_symbols_after_merges(
        symbols.take(batched_rows), vocabulary
    )
    counts[long_rows] = [
        len(ids) for ids in vocabulary.merge_long(symbols.take(long_rows))
    ]
    return split.texts.total(split.words.total(counts))


def _count_symbols_after_merges(
    sequences: Ragged, vocabulary: Vocabulary
) -> np.ndarray:
    """Merge each sequence's lowest-rank pair until none remains, and return the final sequence lengths.

    The sequences share one flat array, each terminated by a `PAD` so that no merge crosses a sequence boundary.
    """
    symbols = np.insert(sequences.values, sequences.offsets[1:], PAD)
    lengths = sequences.lengths + 1
    ranks = vocabulary.ranks(symbols, np.roll(symbols, -1))
    rows = np.arange(len(sequences))
    counts = np.zeros(len(sequences), np.int64)
    while len(rows):
        row_idx = np.repeat(np.arange(len(rows)), lengths)
        min_ranks = np.minimum.reduceat(ranks, lengths_to_offsets(lengths)[:-1])
        active = min_ranks != NO_MERGE
        counts[rows] = lengths - 1

        pos = np.flatnonzero(ranks == np.where(active, min_ranks, -1)[row_idx])
        # If a merge can create a pair of even lower rank, that pair must be merged before the next occurrence.
        pos = (
            _drop_overlapping_positions(pos)
            if vocabulary.merges_in_order
            else pos[np.diff(row_idx[pos], prepend=-1) > 0]
        )
        symbols[pos] = vocabulary.id_of_rank[ranks[pos]]
        changed = np.zeros(len(symbols), bool)
        keep_mask = active[row_idx]
        changed[pos], keep_mask[pos + 1] = True, False

        lengths = (lengths - np.bincount(row_idx[pos], minlength=len(rows)))[active]
        keep_idx = np.flatnonzero(keep_mask)
        rows = rows[active]
        symbols = symbols[keep_idx]
        ranks = ranks[keep_idx]
        pos = np.flatnonzero(changed[keep_idx])
        for left in (pos - 1, pos):
            ranks[left] = vocabulary.ranks(symbols[left], symbols[left + 1])
    return counts


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep the first, third and so on of each run of consecutive positions, such as the pairs in `aaaaa`."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) & 1 == 0]


def token_counts_query(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    context_length: int = 2048,
) -> DataFrame:
    """Return each document's byte count, end-of-word BPE token count and whether it exceeds `context_length`."""
    vocabulary = load_tokenizer_file(tokenizer_path("word_bpe_49k.json", tokenizer_dir))
    counts = read_documents(spark, data_dir).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_count("text", vocabulary).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > context_length)
