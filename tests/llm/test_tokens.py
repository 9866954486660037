"""Token counting, encoding, decoding and packing match the reference tokenizer libraries."""

import base64
import hashlib
import json
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.compare import get_executed_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, read_sample_texts, write_documents
from touchline.llm.byte_bpe import bpe_round_trip_query, decode, encode, encode_texts
from touchline.llm.packing import pack_documents, packed_sequences_query
from touchline.llm.pretokens import BYTE_LEVEL_PATTERN
from touchline.llm.token_counts import count_tokens, token_count, token_counts_query
from touchline.llm.vocabulary import load_rank_file, load_tokenizer_file, tokenizer_path

WORDS, BYTES, RANKS = map(
    tokenizer_path,
    ("word_bpe_49k.json", "byte_bpe_50k.json", "byte_bpe_multi_50k.tiktoken"),
)
FRAGMENTS = [
    *" \n\t'sSaab1.é\xa0\u2003\u0301Σ語😀",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]


def build_tiktoken_encoding(pattern: str = BYTE_LEVEL_PATTERN) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, RANKS.read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def reference_token_ids(tokenizer: Tokenizer, texts: list) -> list[list[int]]:
    encodings = tokenizer.encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.fixture(scope="module")
def assert_like_the_libraries():
    word_vocab = load_tokenizer_file(WORDS)
    byte_vocab = load_tokenizer_file(BYTES)
    rank_vocab = load_rank_file(RANKS)
    word_ref, byte_ref, rank_ref = (
        *(Tokenizer.from_file(str(p)) for p in (WORDS, BYTES)),
        build_tiktoken_encoding(),
    )

    def assert_matches_reference(texts: list[str]) -> None:
        for vocabulary, expected in (
            (word_vocab, reference_token_ids(word_ref, texts)),
            (byte_vocab, reference_token_ids(byte_ref, texts)),
            (rank_vocab, [rank_ref.encode_ordinary(text) for text in texts]),
        ):
            assert (
                encode_texts(pa.array(texts, pa.string()), vocabulary)
                .to_lists()
                .to_pylist()
                == expected
            )
            assert count_tokens(
                pa.array(texts, pa.string()), vocabulary
            ).tolist() == list(map(len, expected))

    return assert_matches_reference


@pytest.fixture(scope="module")
def texts(data_root) -> list:
    return [
        *EDGE_CASE_TEXTS,
        *read_sample_texts(data_root),
        " ".join(read_sample_texts(data_root)),
    ]


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=30,
    )
)
def test_arbitrary_texts_match_reference(assert_like_the_libraries, generated_texts):
    assert_like_the_libraries(generated_texts)


def test_unicode_characters_match_reference(assert_like_the_libraries):
    characters = map(
        chr, [*range(0x3100), *range(0x3100, 0xD800, 7), *range(0xE000, 0x34000, 23)]
    )
    assert_like_the_libraries([f"A{c}'s1{c}2  {c} x" for c in characters])


def test_very_long_words_match_reference(assert_like_the_libraries):
    assert_like_the_libraries(
        ["".join(random.Random(0).choices("etaoinshr", k=30_000)), "z" * 30_001]
    )


def test_custom_split_pattern_is_applied_to_full_text():
    pattern = r"\w+ \w+|\s+|\S"
    encoded = encode_texts(
        pa.array(EDGE_CASE_TEXTS[1:9]), load_rank_file(RANKS, pattern)
    )
    assert encoded.to_lists().to_pylist() == list(
        map(build_tiktoken_encoding(pattern).encode_ordinary, EDGE_CASE_TEXTS[1:9])
    )


def test_loader_accepts_shuffled_merges_and_rejects_dropout(tmp_path):
    spec = json.loads(BYTES.read_text())
    path = tmp_path / "changed.json"
    random.Random(0).shuffle(spec["model"]["merges"])
    path.write_text(json.dumps(spec))
    expected = reference_token_ids(Tokenizer.from_file(str(path)), EDGE_CASE_TEXTS)
    assert count_tokens(
        pa.array(EDGE_CASE_TEXTS), load_tokenizer_file(path)
    ).tolist() == list(map(len, expected))
    spec["model"]["dropout"] = 0.1
    path.write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="dropout"):
        load_tokenizer_file(path)


def test_token_counts(spark, tmp_path, texts):
    counts_df = token_counts_query(spark, write_documents(tmp_path, texts))
    lengths = map(len, reference_token_ids(Tokenizer.from_file(str(WORDS)), texts))
    expected = [
        (n, len((texts[n] or "").encode()), length, length > 2048)
        for n, length in enumerate(lengths)
    ]
    assert get_executed_plan(counts_df).count("ArrowEvalPython") == 1
    assert sorted(counts_df.collect()) == expected


def test_round_trip(spark, tmp_path, texts):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = encoding.encode_ordinary(text)
        digests = (
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    encoding = build_tiktoken_encoding()
    expected = [
        build_expected_row(doc_id, text or "") for doc_id, text in enumerate(texts)
    ]
    assert (
        sorted(bpe_round_trip_query(spark, write_documents(tmp_path, texts)).collect())
        == expected
    )


def test_handles_invalid_token_ids_and_invalid_utf8(spark):
    vocabulary = load_tokenizer_file(BYTES)
    ids_df = spark.createDataFrame(
        [[None], [[]], [[64, None]], [[-1]], [[99999]], [[64, 50256, 127]]],
        "ids array<int>",
    )
    decoded = [
        row[0] for row in ids_df.coalesce(1).select(decode("ids", vocabulary)).collect()
    ]
    assert decoded == [None, b"", None, None, None, b"a<|endoftext|>\xc3"]
    # Deliberately corrupted: the byte 0xFF is not valid UTF-8.
    invalid_df = spark.sql(
        "SELECT cast(X'61FF' AS string) AS text, 7 AS ids, 8 AS n_tokens"
    )
    result = invalid_df.select(
        decode(encode("text", vocabulary), vocabulary),
        token_count("text", vocabulary),
        "ids",
    )
    assert result.collect() == [("a\ufffd".encode(), 2, 7)]


def test_packing_assigns_each_token_to_one_unpadded_sequence(spark, tmp_path, texts):
    chunks = packed_sequences_query(spark, write_documents(tmp_path, texts)).collect()
    chunks_by_doc = defaultdict(list)
    for chunk in sorted(chunks):
        chunks_by_doc[chunk.doc_id].append(chunk)
    for doc_id, ids in enumerate(
        reference_token_ids(Tokenizer.from_file(str(BYTES)), texts)
    ):
        ids, start = np.array([*ids, 0], "<u4"), 0
        lengths = [1024] * (len(ids) // 1024) + [
            2**bit for bit in range(9, -1, -1) if len(ids) >> bit & 1
        ]
        for chunk, length in zip(chunks_by_doc[doc_id], lengths, strict=True):
            assert chunk[1:5] == (
                start,
                length,
                zlib.crc32(ids[start : start + length]),
                len(ids),
            )
            start += length
    chunks.sort(key=lambda chunk: chunk.sequence_id)
    assert [(chunk.sequence_id, chunk.offset) for chunk in chunks] == [
        (i, 0) for i in range(len(chunks))
    ]
    assert [chunk.length for chunk in chunks] == sorted(
        (chunk.length for chunk in chunks), reverse=True
    )


def test_packing_keeps_null_and_duplicate_doc_ids_and_ignores_extra_columns(
    spark, tmp_path
):
    vocabulary = load_tokenizer_file(BYTES)
    docs_df = spark.createDataFrame(
        [(None, "a b"), (1, None), (1, None)], "doc_id int, text string"
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(["start", "ids", "bucket", "row_no"], F.lit("x"))
    )
    packed_df = pack_documents(
        docs_df,
        vocabulary,
        max_length=2,
        end_id=50256,
        folder=str(tmp_path / "sequences"),
    )
    sorted_rows = packed_df.orderBy("doc_id", "start").collect()
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in sorted_rows
    ]
    assert actual == [(None, [64, 275]), (None, [50256]), (1, [50256]), (1, [50256])]
    assert spark.read.parquet(str(tmp_path / "sequences")).count() == 4
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(docs_df, vocabulary, max_length=1000)


@pytest.mark.parametrize(
    "query", [token_counts_query, bpe_round_trip_query, packed_sequences_query]
)
def test_empty_table_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_documents(tmp_path, [])).collect() == []
