"""Test that the grouped prefix-filtering join finds exactly the same similar pairs as an all-pairs comparison."""

import itertools
import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_tables_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, run_sql, write_documents
from touchline.llm import parcels, similarity_join
from touchline.llm.ragged import Ragged
from touchline.llm.shingles import shared_shingles
from touchline.llm.similarity_join import (
    SimilarityConfig,
    drop_near_duplicates,
    similarity_classes,
    similarity_classes_query,
)
from touchline.llm.tiles import join_tile, intersection_sizes


def brute_force_similarity_classes(
    texts: list, threshold: str = "0.75", width: int = 5
) -> list[tuple]:
    def extract_shingles(text: str | None) -> set:
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width, 0) + 1)
            if words
        }

    shingle_sets, component_ids, link_counts = (
        list(map(extract_shingles, texts)),
        list(range(len(texts))),
        [0] * len(texts),
    )
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if left & right and len(left & right) >= Fraction(threshold) * len(
            left | right
        ):
            link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
            min_label, max_label = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_label if label == max_label else label for label in component_ids
            ]
    return list(
        zip(range(len(texts)), map(len, shingle_sets), component_ids, link_counts)
    )


def generate_near_duplicates(seed: int, count: int) -> list[str]:
    """Generate texts by making small edits to earlier ones, so that many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    footer = random_text(rng, 25)
    texts = [
        f"{random_text(rng, rng.choice([0, 3, 20, 60, 150]))} {rng.choice([footer, ''])}"
        for _ in range(12)
    ]
    while len(texts) < count:
        words = rng.choice(texts).split()
        start = rng.choice([0, len(words), rng.randint(0, len(words))])
        words[start : start + rng.randrange(3)] = random_text(
            rng, rng.randrange(4), 6
        ).split()
        texts.append(rng.choice([" ", " ", "\n\t"]).join(words))
    return texts


def create_documents_df(spark, texts: list):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


@pytest.mark.parametrize(
    ("threshold", "width", "block_sets"),
    [("0.75", 5, 512), ("0.75", 5, 7), ("0.5", 2, 20)],
)
def test_classes_match_brute_force_on_near_duplicates_and_edge_cases(
    spark, threshold, width, block_sets
):
    texts = [
        *generate_near_duplicates(block_sets, 350),
        *EDGE_CASE_TEXTS,
        "THE same\x0bROW",
        "É b",
        "é b",
    ]
    actual_df = similarity_classes(
        create_documents_df(spark, texts),
        SimilarityConfig(float(threshold), width, block_sets),
    )
    assert sorted(actual_df.collect()) == brute_force_similarity_classes(
        texts, threshold, width
    )


def test_threshold_is_exact_for_short_and_very_long_texts(spark):
    words = [f"u{i}" for i in range(200_000)]
    texts = [
        " ".join(words[: num_shingles + 4])
        for num_shingles in (12, 9, 6, 4, 3, 160_000, 120_000, 89_999)
    ]
    actual = sorted(similarity_classes(create_documents_df(spark, texts)).collect())
    assert [row.component_id for row in actual] == [0, 0, 2, 3, 3, 5, 5, 7]


def test_tiles_never_exceed_two_blocks_with_many_duplicates(spark, monkeypatch):
    def join_tile_with_size_check(groups: pa.Table, threshold: Fraction) -> pa.Table:
        if len(groups["members"].combine_chunks().flatten()) > 2 * 16:
            raise OverflowError("a tile outgrew its blocks")
        return join_tile(groups, threshold)

    monkeypatch.setattr(similarity_join, "join_tile", join_tile_with_size_check)
    words = random_text(random.Random(5), 120).split()
    texts = [
        " ".join([*words[: n % 120], f"own{n}", *words[n % 120 + 1 :]])
        for n in range(300)
    ]
    texts += [" ".join(words)] * 200
    assert sorted(
        similarity_classes(
            create_documents_df(spark, texts), SimilarityConfig(block_sets=16)
        ).collect()
    ) == brute_force_similarity_classes(texts)


def test_deduplication_skips_intra_cluster_tiles_without_losing_links(
    spark, monkeypatch
):
    def join_tiles_spy(groups, visits, threshold):
        visit_counts.append(visits.count())
        return original_join_tiles(groups, visits, threshold)

    original_join_tiles = similarity_join._join_tiles
    visit_counts = []
    rng = random.Random(7)
    monkeypatch.setattr(similarity_join, "_join_tiles", join_tiles_spy)
    words = random_text(rng, 150).split()
    edit_positions = (
        {*rng.sample(range(150), 2 if n % 50 else rng.randint(3, 7))}
        for n in range(600)
    )
    texts = [
        " ".join(word * (1 + (i in positions)) for i, word in enumerate(words))
        for positions in edit_positions
    ]
    texts += generate_near_duplicates(2, 100)
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, texts), SimilarityConfig(block_sets=10)
    )
    assert {row.doc_id for row in deduplicated_df.collect()} == {
        component_id for _, _, component_id, _ in brute_force_similarity_classes(texts)
    }
    assert len(visit_counts) == 2 and sum(visit_counts) < 600 * 60 / 5


def test_classes_are_unchanged_without_link_counts(spark):
    texts = [*generate_near_duplicates(4, 150), *EDGE_CASE_TEXTS]
    actual_df = similarity_classes(
        create_documents_df(spark, texts),
        SimilarityConfig(block_sets=7),
        count_links=False,
    )
    assert sorted(actual_df.collect()) == [
        row[:3] for row in brute_force_similarity_classes(texts)
    ]


def test_recovers_from_lost_shuffle_output(spark, settings, vanishing_shuffles):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    texts = generate_near_duplicates(3, 200)
    assert sorted(
        similarity_classes(
            create_documents_df(spark, texts).repartition(8, "doc_id")
        ).collect()
    ) == brute_force_similarity_classes(texts)


def test_keeps_one_row_per_class_with_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b"),
        (7, "A B"),
        (7, "A B"),
        (7, "c"),
        (None, "d"),
        (None, "d"),
        (3, None),
        (3, None),
        (9, "a b"),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id int, text string")
    docs_df = docs_df.withColumns(
        dict.fromkeys(["node", "NODE_", "size", "id", "component_id"], F.lit("x"))
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    actual = sorted((row[:2] for row in deduplicated_df.collect()), key=str)
    assert actual == [(3, None), (3, None), (7, "A B"), (7, "c"), (None, "d")]


def test_multi_hop_shingle_routing_matches_direct_routing(spark, monkeypatch):
    docs_df = create_documents_df(spark, generate_near_duplicates(1, 200)).toDF(
        "node", "text"
    )
    expected = sorted(shared_shingles(docs_df, 5, text_bytes=0).collect())
    monkeypatch.setattr(parcels, "_MOST_WAYS", 3)
    assert parcels.Route.to_at_least(20) == parcels.Route((3, 9, 27))
    assert (
        sorted(shared_shingles(docs_df, 5, text_bytes=20 * 2**24).collect()) == expected
    )


def test_query_matches_sql_on_sample_documents(spark, data_root):
    data_dir = data_root / "sf0.001"
    assert_tables_equal(
        similarity_classes_query(spark, str(data_dir)),
        run_sql("similarity_classes", data_dir, "documents"),
    )


def test_handles_empty_table(spark, tmp_path):
    assert (
        similarity_classes_query(spark, write_documents(tmp_path, [])).collect() == []
    )


def test_intersection_sizes_count_both_rare_and_frequent_values():
    rng = random.Random(6)
    sets = [
        {*rng.sample(range(9), 4), *rng.sample(range(2000), rng.randrange(40))}
        for _ in range(150)
    ]
    left, right = (
        Ragged.of_lists(pa.array(map(list, side))) for side in (sets[:90], sets[90:])
    )
    assert np.array_equal(
        intersection_sizes(left, right),
        [
            [len(left_set & right_set) for right_set in sets[90:]]
            for left_set in sets[:90]
        ],
    )
