"""Word-level and document-level language identification, with support for code-switched text."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.batches import CHUNK_BYTES, map_texts
from touchline.llm.crf import LanguageModel, split_letter_words
from touchline.llm.expressions import literal_array, uniform_draw
from touchline.llm.tables import read_documents, sanitize_text

UNDETERMINED = "und"
# A label column with more distinct values than this is assumed not to contain languages.
_MAX_LANGUAGES = 500


def fit_language_model(
    documents: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    max_documents: int = 6000,
    excerpt_chars: int = 800,
) -> LanguageModel:
    """Fit a model on a bounded sample: one excerpt from each of at most `max_documents` labelled texts.

    The sample is stratified with an equal quota per language. Sampling and excerpt offsets use a hash of the text,
    so duplicates count once and the model does not depend on input order. Rows with a null label or no letters
    are ignored; if no rows remain, the model has no languages.
    """
    labelled = documents.select(
        F.col(label_column).cast("string").alias("label"),
        F.col(text_column).alias("text"),
    )
    labelled = labelled.where(F.isnotnull("label") & F.col("text").rlike(r"\p{L}"))
    counts_df = labelled.groupBy("label").agg(F.approx_count_distinct("text"))
    text_counts = dict(counts_df.limit(_MAX_LANGUAGES + 1).collect())
    if len(text_counts) > _MAX_LANGUAGES:
        raise ValueError(f"{label_column} has more than {_MAX_LANGUAGES} values")

    count_map = F.map_from_arrays(
        literal_array(text_counts, "string"),
        literal_array(text_counts.values(), "bigint"),
    )
    # Approximate rank of each text in a random ordering of its language's texts.
    sample_rank = uniform_draw("text") * count_map[F.col("label")]
    start = uniform_draw(F.lit(1), "text") * F.greatest(
        F.length("text") - excerpt_chars, F.lit(0)
    )
    excerpt = sanitize_text(F.substring("text", start.cast("int") + 1, excerpt_chars))
    sampled_df = labelled.where(sample_rank <= max_documents / max(len(text_counts), 1))
    excerpts = sampled_df.select(
        sample_rank.alias("turn"), "label", excerpt.alias("text")
    ).distinct()
    sample = excerpts.orderBy(*excerpts.columns).limit(max_documents).toArrow()
    return LanguageModel.fit(
        sample["text"].combine_chunks(), sample["label"].combine_chunks()
    )


def identify_language(text: Column | str, model: LanguageModel) -> Column:
    """Predict each full text's dominant language as a struct of `lang` and `score`, its expected share of the words.

    Returns `und` with score 0 if the text is null or has no letters, or if the model has no languages.
    Ties resolve to the language that sorts first. Rows are processed independently, without a shuffle.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        words, word_ids = split_letter_words(texts)
        scores = np.zeros((len(texts), 1 + len(model.languages)))
        has_words = word_ids.lengths > 0
        if model.languages:
            sums = np.add.reduceat(
                model.word_marginals(words, word_ids),
                word_ids.starts[has_words],
                dtype=np.float64,
            )
            scores[has_words, 1:] = (sums / sums.sum(axis=1, keepdims=True)).round(4)
        predictions = pa.array([UNDETERMINED, *model.languages]).take(
            scores.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predictions, scores.max(axis=1)], ["lang", "score"]
        )

    return map_texts(
        predict_batch, text, "struct<lang: string, score: double>", _chunk_bytes(model)
    )


def label_words(text: Column | str, model: LanguageModel) -> Column:
    """Return all normalized words of each text in order, with their most likely `lang` and its `probability`."""

    def label_batch(texts: pa.Array) -> pa.Array:
        words, word_ids = split_letter_words(texts)
        marginals = np.zeros(
            (len(word_ids.values), 1 + len(model.languages)), np.float32
        )
        if model.languages:
            marginals[:, 1:] = np.minimum(model.word_marginals(words, word_ids), 1)
        predictions = pa.array([UNDETERMINED, *model.languages]).take(
            marginals.argmax(axis=1)
        )
        columns = [words.take(word_ids.values), predictions, marginals.max(axis=1)]
        labelled = pa.StructArray.from_arrays(columns, ["word", "lang", "probability"])
        return pa.ListArray.from_arrays(
            pa.array(word_ids.offsets, pa.int32()), labelled
        )

    return_type = "array<struct<word: string, lang: string, probability: float>>"
    return map_texts(label_batch, text, return_type, _chunk_bytes(model))


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Keep documents whose dominant language covers at least `min_score` of their words, preserving all columns.

    If `languages` is given, it must include the dominant language. Null texts and texts with no letters are
    dropped. If the model has no languages, all other documents are kept.
    """
    if not model.languages:
        return documents.where(F.col(text_column).rlike(r"\p{L}"))
    prediction = identify_language(text_column, model)
    return documents.where(
        prediction.lang.isin(*(languages or model.languages))
        & (prediction.score >= min_score)
    )


def _chunk_bytes(model: LanguageModel) -> int:
    """Return a chunk size scaled to the model, since memory usage grows with words times languages."""
    return 4 * CHUNK_BYTES // max(len(model.languages), 6)


def language_id_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. A quarter of them are marked `held_out` and excluded from training."""
    documents = read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    prediction = identify_language(
        "text", fit_language_model(documents.where(~held_out))
    )
    columns = {
        "held_out": held_out,
        "lang_pred": prediction.lang,
        "score": prediction.score,
    }
    return documents.withColumns(columns).select("doc_id", *columns)
