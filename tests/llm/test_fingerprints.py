"""Test that Order MinHash matches a brute-force reference and detects edits that preserve a text's set of words."""

import random
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.compare import get_executed_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text
from touchline.llm.fingerprints import (
    signature_similarity,
    order_minhash,
    signature_to_hex,
)

HASH_MASK = 2**64 - 2**28


def brute_force_order_minhash(
    text: str, k: int, tuple_size: int, num_sketches: int
) -> list[list[int]]:
    """Return the hashes of each sketch's minimum k-mers in text order, numbering repeated k-mers by occurrence."""
    words = text.split()
    occurrences = Counter()
    entries = []
    for position in range(max(len(words) - k, 0) + 1):
        kmer_hash = 42
        for word in words[position : position + k]:
            kmer_hash = xxhash.xxh64_intdigest(word.encode(), kmer_hash)
        kmer = struct.pack("<Q", kmer_hash & HASH_MASK)
        occurrence_hash = xxhash.xxh64_intdigest(
            struct.pack("<i", occurrences[kmer]), xxhash.xxh64_intdigest(kmer, 42)
        )
        entries.append(
            (
                occurrence_hash & HASH_MASK | position,
                position,
                *struct.unpack("<q", kmer),
            )
        )
        occurrences[kmer] += 1
    tuples = []
    for offset in (
        2**63 + 2**64 * index // num_sketches for index in range(num_sketches)
    ):
        min_entries = sorted(entries, key=lambda entry: (entry[0] - offset) % 2**64)[
            :tuple_size
        ]
        tuples.append([kmer for _, kmer in sorted(entry[1:] for entry in min_entries)])
    return tuples


def compute_similarities(spark, pairs: list[tuple]) -> list[float]:
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    signatures_df = pairs_df.select(
        order_minhash("one").alias("one"), order_minhash("other").alias("other")
    )
    return [
        row[0]
        for row in signatures_df.select(signature_similarity("one", "other")).collect()
    ]


@pytest.mark.parametrize(("k", "tuple_size", "sketches"), [(2, 2, 64), (1, 3, 10)])
def test_signatures_match_brute_force(spark, k, tuple_size, sketches):
    rng = random.Random(1)
    texts = [
        random_text(rng, num_words, vocab_size)
        for num_words in (0, 1, 2, 3, 4, 8, 9, 300)
        for vocab_size in (1, 3, 1000)
    ]
    rows = [
        (text, brute_force_order_minhash(text, k, tuple_size, sketches))
        for text in texts
    ]
    df = spark.createDataFrame(rows, "text string, tuples array<array<bigint>>")
    expected_col = F.transform("tuples", lambda kmers: F.hash(kmers))
    for actual, expected in df.select(
        order_minhash("text", k, tuple_size, sketches), expected_col
    ).collect():
        assert actual == expected


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    rng = random.Random(2)
    first, second, other = (random_text(rng, 1000) for _ in range(3))
    text = f"{first} {second}"
    variants = [
        text,
        text.replace("w11", "x"),
        f"{second} {first}",
        f"{text} " * 4,
        f"{first} {other}",
        other,
    ]
    identical, edited, reordered, repeated, half_shared, unrelated = (
        compute_similarities(spark, [(text, variant) for variant in variants])
    )
    assert (
        identical == 1 > edited > 0.7 > reordered > 0.3 > half_shared > unrelated == 0
    )
    assert repeated < 0.3


def test_similarity_covers_unsegmented_scripts_and_end_of_long_text(spark):
    rng = random.Random(3)
    cjk_text = "".join(chr(0x4E00 + rng.randrange(2000)) for _ in range(1000))
    repetitive_text = "again " * 100_000
    shifted, extended = compute_similarities(
        spark,
        [
            (cjk_text, cjk_text[1:]),
            (repetitive_text, repetitive_text + random_text(rng, 50_000)),
        ],
    )
    assert shifted > 0.9 > extended > 0.1


def test_handles_edge_case_rows_and_empty_table(spark):
    df = spark.createDataFrame(
        [(text, 1) for text in EDGE_CASE_TEXTS], "text string, signature int"
    )
    fingerprints_df = df.select(signature_to_hex(order_minhash("text")))
    actual = [row[0] for row in fingerprints_df.collect()]
    assert {len(bytes.fromhex(fingerprint)) for fingerprint in actual} == {256}
    assert (
        len(set(actual[:4])) == 1
        and actual[-1] == actual[-2]
        and len(set(actual)) == len(actual) - 4
    )
    assert "Python" not in get_executed_plan(fingerprints_df)
    assert df.limit(0).select(order_minhash("text")).collect() == []
