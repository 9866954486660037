"""Test that the CRF computes exact marginals and identifies languages in held-out and code-switched text."""

import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import get_executed_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, write_documents
from touchline.llm.crf import LanguageModel, forward_backward
from touchline.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language,
    label_words,
    language_id_query,
)
from touchline.llm.ragged import Ragged

# Three synthetic languages that share some syllables and the word "da".
SYLLABLES = {
    "aa": "ka ki ru mo ta".split(),
    "bb": "ber gel ö stra ta".split(),
    "cc": "ri ção lu mo ве".split(),
}


def generate_text(rng: random.Random, language: str, num_words: int) -> str:
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )
    return " ".join("da" if i % 5 == 2 else word for i, word in enumerate(words))


@pytest.fixture(scope="module")
def model() -> LanguageModel:
    rng = random.Random(0)
    labels = ["aa"] * 60 + ["bb"] * 10 + ["cc"] * 5
    return LanguageModel.fit(
        pa.array([generate_text(rng, label, 50) for label in labels]), pa.array(labels)
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(6, 3))
    transitions = rng.normal(size=(3, 3))
    chains = Ragged(rng.integers(6, size=9), np.array([0, 3, 3, 4, 9]))
    marginals = np.zeros((9, 3))
    transition_counts = np.zeros((3, 3))
    for start, stop in itertools.pairwise(np.unique(chains.offsets)):
        paths = np.array(list(itertools.product(range(3), repeat=stop - start)))
        scores = emissions[chains.values[start:stop], paths].sum(axis=1)
        scores += transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        for path, probability in zip(paths, np.exp(scores) / np.exp(scores).sum()):
            marginals[np.arange(start, stop), path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    for actual, expected in zip(
        forward_backward(emissions, chains, transitions), (marginals, transition_counts)
    ):
        np.testing.assert_allclose(actual, expected)


def test_log_likelihood_gradients_match_finite_differences():
    def log_likelihood() -> float:
        paths = np.array(list(itertools.product(range(2), repeat=4)))
        scores = model.emissions(features)[chain.values, paths].sum(axis=1)
        scores += model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        return scores[(paths == labels).all(axis=1)][0] - np.logaddexp.reduce(scores)

    rng = np.random.default_rng(1)
    labels = np.array([0, 0, 1, 1])
    model = LanguageModel(
        ("aa", "bb"), pa.array([]), rng.normal(size=(2, 5)), rng.normal(size=(2, 2))
    )
    features = Ragged(np.array([0, 1, 1, 2, 3, 4, 0]), np.array([0, 3, 4, 7]))
    chain = Ragged(np.array([0, 2, 1, 0]), np.array([0, 4]))
    for params, gradient in zip(
        (model.weights, model.transitions), model.gradients(features, chain, labels)
    ):
        for index in np.ndindex(params.shape):
            baseline = log_likelihood()
            params[index] += 1e-7
            assert (log_likelihood() - baseline) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_code_switched_words_are_labelled_using_context(spark, model):
    rng = random.Random(1)
    span_langs = ["aa", "cc", "bb", "aa", "bb", "cc"]
    text = " -- ".join(generate_text(rng, language, 10) for language in span_langs)
    words = spark.range(1).select(label_words(F.lit(text), model)).first()[0]
    is_correct = [
        word.lang == language
        for word, language in zip(words, np.repeat(span_langs, 10), strict=True)
    ]
    assert np.mean(is_correct) > 0.95
    assert {word.lang for word in words if word.word == "da"} == set(SYLLABLES)
    assert (model.transitions.argmax(axis=1) == range(3)).all()


def test_long_text_is_classified_without_truncation(spark, model):
    rng = random.Random(2)
    df = spark.createDataFrame(
        [[f"{generate_text(rng, 'aa', 40_000)} {generate_text(rng, 'cc', 60_000)}"]],
        "text string",
    )
    assert df.select(identify_language("text", model)).first()[0] == (
        "cc",
        pytest.approx(0.6, abs=0.01),
    )


def test_filter_preserves_rows_with_dominant_language(spark, model):
    rng = random.Random(3)
    texts = [
        generate_text(rng, "aa", 20),
        generate_text(rng, "bb", 3),
        " ".join(generate_text(rng, lang, 20) for lang in SYLLABLES),
    ]
    texts += ["12 !", None]
    df = spark.createDataFrame(
        [(text, n, n) for n, text in enumerate(texts * 2)],
        "text string, lang int, score int",
    )
    assert [row.score for row in filter_by_language(df, model).collect()] == [
        0,
        1,
        5,
        6,
    ]
    assert [
        row.score for row in filter_by_language(df, model, languages=["bb"]).collect()
    ] == [1, 6]
    assert filter_by_language(df, fit_language_model(df.limit(0))).count() == 6


def test_held_out_accuracy_without_label_leakage(spark, data_root, tmp_path):
    table = (
        pq.read_table(data_root / "sf0.01" / "documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    predictions_df = language_id_query(spark, str(data_root / "sf0.01"))
    assert get_executed_plan(predictions_df).count("ArrowEvalPython") == 1
    actual = sorted(predictions_df.collect())
    assert [row.held_out for row in actual] == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in table["doc_id"]
    ]
    assert (
        np.mean(
            [
                row.lang_pred == lang
                for row, lang in zip(actual, table["lang"])
                if row.held_out
            ]
        )
        > 0.95
    )

    corrupted_labels = [
        "zz" if row.held_out else lang for row, lang in zip(actual, table["lang"])
    ]
    data_dir = write_documents(
        tmp_path, table["text"][::-1], table["doc_id"][::-1], corrupted_labels[::-1]
    )
    rerun_rows = sorted(language_id_query(spark, data_dir).collect())
    assert [row[:3] for row in rerun_rows] == [row[:3] for row in actual]
    assert [row.score for row in rerun_rows] == pytest.approx(
        [row.score for row in actual], abs=2e-4
    )


@pytest.mark.parametrize("label", ["en", None])
def test_handles_edge_case_rows_with_single_language_or_no_labels(
    spark, tmp_path, label
):
    ids = [None, *range(1, len(EDGE_CASE_TEXTS))]
    data_dir = write_documents(tmp_path, EDGE_CASE_TEXTS, ids, [label] * len(ids))
    actual = {
        row.doc_id: row[2:] for row in language_id_query(spark, data_dir).collect()
    }
    identifiable_flags = (
        label and any(map(str.isalpha, text or "")) for text in EDGE_CASE_TEXTS
    )
    assert actual == {
        doc_id: (label, 1) if is_identifiable else ("und", 0)
        for doc_id, is_identifiable in zip(ids, identifiable_flags)
    }


def test_handles_empty_table(spark, tmp_path):
    assert language_id_query(spark, write_documents(tmp_path, [])).collect() == []
