"""A linear-chain conditional random field (CRF) for word-level language identification.

The model follows King and Abney, "Labeling the Languages of Words in Mixed-Language Documents" (NAACL 2013).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.batches import split_words
from touchline.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

# N-grams and affixes are hashed into 2 ** _HASH_BITS weights per language.
_HASH_BITS = 17
_LONGEST_NGRAM, _LONGEST_AFFIX = 3, 4
# For inference, each text is split into consecutive chains of at most this many words.
_CHAIN_WORDS = 2048

_SPANS_PER_STEP = 160
_MEAN_SPAN_WORDS = 24
_TRAINING_CHAIN_WORDS = 64
_LEARNING_RATE, _WEIGHT_DECAY = 0.3, 0.01


def split_letter_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Return the distinct words (lowercased, letters and marks only) and each text as indices into them."""
    raw_words, raw_word_ids = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(raw_words), r"[^\pL\pM]+", ""
    ).dictionary_encode()
    word_ids = Ragged(
        normalized.indices.to_numpy()[raw_word_ids.values], raw_word_ids.offsets
    )
    has_letter = pc.match_substring_regex(normalized.dictionary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    return normalized.dictionary, word_ids.where(has_letter[word_ids.values])


@dataclass(frozen=True)
class LanguageModel:
    """A CRF with `weights` of shape (languages, features) and `transitions` scores for each pair of languages."""

    languages: tuple[str, ...]
    lexicon: pa.Array
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: pa.Array, steps_per_language: int = 25
    ) -> LanguageModel:
        """Maximize the conditional likelihood with AdaGrad on synthetic code-switched chains.

        Each text has one label, so language switches are simulated by concatenating spans of different texts.
        Languages are sampled uniformly to correct for class imbalance. Sampling uses a fixed seed.
        """
        languages, label_ids = np.unique(
            labels.to_numpy(zero_copy_only=False), return_inverse=True
        )
        words, word_ids = split_letter_words(texts)
        by_label = word_ids.take(np.argsort(label_ids, kind="stable"))
        corpora = Ragged(
            by_label.values,
            by_label.offsets[lengths_to_offsets(np.bincount(label_ids))],
        )
        # Exclude words that occur only once, so they serve as out-of-vocabulary training examples.
        lexicon = words.filter(np.bincount(word_ids.values, minlength=len(words)) > 1)
        num_languages = len(languages)
        features = _extract_features(words, lexicon)
        weights = np.zeros(
            (num_languages, 2**_HASH_BITS + 1 + len(lexicon)), np.float32
        )
        # Initialize from the transition odds in the training chains. From zero, AdaGrad would converge slowly.
        transitions = np.log1p(
            (_MEAN_SPAN_WORDS - 1)
            * num_languages
            * np.eye(num_languages, dtype=np.float32)
        )
        model = cls(tuple(languages), lexicon, weights, transitions)

        rng = np.random.default_rng(0)
        params = (model.weights, model.transitions)
        accumulators = [np.ones_like(param) for param in params]
        for _ in range(
            steps_per_language * num_languages if len(word_ids.values) else 0
        ):
            chains, targets = _sample_code_switched_chains(corpora, rng)
            for param, accumulator, gradient in zip(
                params, accumulators, model.gradients(features, chains, targets)
            ):
                gradient -= _WEIGHT_DECAY * param
                accumulator += gradient**2
                param += _LEARNING_RATE * gradient / np.sqrt(accumulator)
        return model

    def word_marginals(self, words: pa.Array, texts: Ragged) -> np.ndarray:
        """Return the language probabilities at each word position, given the output of `split_letter_words`."""
        n_chains = -(-texts.lengths // _CHAIN_WORDS)
        starts = (
            np.repeat(texts.starts, n_chains)
            + concat_ranges(np.zeros_like(n_chains), n_chains) * _CHAIN_WORDS
        )
        chains = Ragged(texts.values, np.append(starts, len(texts.values)))
        return forward_backward(
            self.emissions(_extract_features(words, self.lexicon)),
            chains,
            self.transitions,
        )[0]

    def emissions(self, features: Ragged) -> np.ndarray:
        """Return each word's emission score for each language."""
        sums = np.stack(
            [
                np.add.reduceat(row.take(features.values), features.starts)
                for row in self.weights
            ],
            axis=1,
        )
        return sums * _feature_value(features)

    def gradients(
        self, features: Ragged, chains: Ragged, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients (observed minus expected counts) for the weights and transitions."""
        features = features.take(chains.values)
        positions = Ragged(np.arange(len(targets)), chains.offsets)
        marginals, expected_transitions = forward_backward(
            self.emissions(features), positions, self.transitions
        )
        observed = np.eye(len(self.languages))[targets]
        errors = (observed - marginals) * _feature_value(features)
        size = self.weights.shape[1]
        weight_grads = [
            np.bincount(features.values, np.repeat(error, features.lengths), size)
            for error in errors.T
        ]
        next_pos = np.delete(positions.values, chains.starts)
        return (
            np.array(weight_grads, np.float32),
            observed[next_pos - 1].T @ observed[next_pos] - expected_transitions,
        )


def forward_backward(
    emissions: np.ndarray, chains: Ragged, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label marginals at each position and the expected transition counts over all chains.

    `chains` holds row indices into `emissions`. All chains are processed as a batch, one position per step.
    They are sorted longest first, so the chains still active at a step are always the first rows of its matrix.
    """
    potentials = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    pairwise = np.exp(transitions)
    order = np.argsort(-chains.lengths, kind="stable")
    starts = chains.starts[order]
    ones = np.ones((len(pairwise), 1), pairwise.dtype)
    active_counts = np.searchsorted(
        -chains.lengths[order], -np.arange(chains.lengths.max(initial=0))
    )

    beliefs = []
    for step, count in enumerate(active_counts):
        belief = potentials.take(chains.values[starts[:count] + step], axis=0)
        if beliefs:
            belief *= beliefs[-1][:count] @ pairwise
        beliefs.append(belief / (belief @ ones))

    marginals = np.empty((len(chains.values), len(pairwise)), potentials.dtype)
    pair_sums = np.zeros_like(pairwise)
    next_marginals = potentials[:0]
    while beliefs:
        belief = beliefs.pop()
        continuing = belief[: len(next_marginals)]
        # Ratio of the next position's smoothed marginals to the probabilities predicted by the forward pass.
        smoothing_ratio = next_marginals / (continuing @ pairwise)
        pair_sums += continuing.T @ smoothing_ratio
        continuing *= smoothing_ratio @ pairwise.T
        marginals[starts[: len(belief)] + len(beliefs)] = next_marginals = belief
    return marginals, pair_sums * pairwise


def _extract_features(words: pa.Array, lexicon: pa.Array) -> Ragged:
    """Return each word's feature indices: its character n-grams, prefixes, suffixes and lexicon entry."""
    padded = pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    code_points = np.frombuffer(
        Ragged.of_bytes(padded).values.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    lengths = pc.utf8_length(padded).to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]
    ends = lengths_to_offsets(lengths)[1:]
    remaining_chars = np.repeat(ends, lengths) - np.arange(len(code_points))

    ngrams, affixes, hashes = [], [], np.zeros(len(code_points), np.uint32)
    for size in range(1, _LONGEST_AFFIX + 2):
        hashes = _mix_hashes(
            hashes
            + np.where(remaining_chars >= size, np.roll(code_points, 1 - size), 1)
        )
        ngrams.append(hashes)
        if size > 1:
            affixes += [
                _mix_hashes(hashes[starts] + 2),
                _mix_hashes(hashes[np.maximum(starts, ends - size)] + 3),
            ]

    per_char, per_word = (
        np.stack(group, axis=1) >> 32 - _HASH_BITS
        for group in (ngrams[:_LONGEST_NGRAM], affixes)
    )
    lexicon_features = (
        2**_HASH_BITS
        + 1
        + pc.index_in(words, lexicon.cast(words.type)).fill_null(-1).to_numpy()
    )
    per_word = np.column_stack([per_word, lexicon_features])
    feature_ids = np.insert(
        per_char.ravel(),
        np.repeat(ends * _LONGEST_NGRAM, per_word.shape[1]),
        per_word.ravel(),
    )
    return Ragged(
        feature_ids.astype(np.intp),
        lengths_to_offsets(lengths * _LONGEST_NGRAM + per_word.shape[1]),
    )


def _feature_value(features: Ragged) -> np.ndarray:
    """Return each word's L2 normalization factor, which keeps long words from dominating their neighbours."""
    return 1 / np.sqrt(features.lengths[:, None], dtype=np.float32)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> 15)) * np.uint32(0x9E3779B1)


def _sample_code_switched_chains(
    corpora: Ragged, rng: np.random.Generator
) -> tuple[Ragged, np.ndarray]:
    """Return code-switched chains built from random spans of the corpora, and the target label at each position."""
    lengths = rng.geometric(1 / _MEAN_SPAN_WORDS, _SPANS_PER_STEP)
    labels = rng.choice(np.flatnonzero(corpora.lengths), _SPANS_PER_STEP)
    targets = np.repeat(labels, lengths)
    indices = (
        corpora.starts[targets]
        + concat_ranges(rng.integers(corpora.lengths[labels]), lengths)
        % corpora.lengths[targets]
    )
    offsets = np.append(np.arange(0, len(indices), _TRAINING_CHAIN_WORDS), len(indices))
    return Ragged(corpora.values[indices], offsets), targets
