"""Split texts into pre-tokens, the spans whose boundaries BPE merges never cross."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import Split

from touchline.llm.batches import dictionary_encode
from touchline.llm.ragged import Ragged, lengths_to_offsets

# The split patterns of the public byte-level and word-end vocabularies.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
WORD_END_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""

# Lookup table for the UTF-8 leading bytes of whitespace characters.
_MAY_START_WHITESPACE = np.isin(
    np.arange(256), [*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3]
)
_CLAUSE_ENDS = ".,;:!?"
_ENDS_CLAUSE = np.isin(np.arange(256), list(_CLAUSE_ENDS.encode()))
_IS_ASCII_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
# Normalizer steps that yield the same pre-tokens per word as on the full text, and leave a-z unchanged.
_NORMALIZER_STEPS = [{"type": "NFC"}, {"type": "Lowercase"}]
_PER_WORD_NORMALIZER_STEPS = {
    BYTE_LEVEL_PATTERN: _NORMALIZER_STEPS,
    WORD_END_PATTERN: [
        *_NORMALIZER_STEPS,
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    ],
}
# Characters newer than Arrow's Unicode tables. Regex engines disagree on which of these are letters.
_UNASSIGNED_CHAR_PATTERN = r"[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}\p{Co}]"


@dataclass(frozen=True)
class SplitTexts:
    """Dictionary-encoded texts: `texts` indexes the distinct `words`, which index the distinct `pretokens`."""

    texts: Ragged
    words: Ragged
    pretokens: pa.Array


@dataclass(frozen=True)
class PreTokenizer:
    """Keeps special tokens verbatim, then normalizes the text between them and matches it against `pattern`."""

    pattern: str
    specials: tuple[str, ...] = ()
    normalizer: Normalizer | None = None

    def split(self, texts: pa.Array) -> SplitTexts:
        raw = Ragged.of_bytes(texts)
        boundaries = self._cuts(raw)
        words, word_codes = dictionary_encode(
            Ragged(raw.values, boundaries).to_binary(),
            np.searchsorted(boundaries, raw.offsets),
        )
        matches = self._matches(words.cast(pa.string()))
        pretokens, codes = dictionary_encode(
            matches.flatten(), lengths_to_offsets(matches.value_lengths().to_numpy())
        )
        return SplitTexts(word_codes, codes, pretokens)

    @property
    def _goes_by_words(self) -> bool:
        """Whether texts can safely be pre-tokenized word by word.

        Requires a known pattern and normalizer, and no special token that is all letters or could span a word boundary.
        """
        if self.pattern not in _PER_WORD_NORMALIZER_STEPS:
            return False
        if self.normalizer:
            spec = json.loads(self.normalizer.__getstate__())
            if any(
                step not in _PER_WORD_NORMALIZER_STEPS[self.pattern]
                for step in spec.get("normalizers", [spec])
            ):
                return False
        return not any(
            regex.search(rf"[ {_CLAUSE_ENDS}]|^\p{{L}}+$", special)
            for special in self.specials
        )

    def _cuts(self, texts: Ragged) -> np.ndarray:
        """Return the byte offsets where texts can be split without changing their pre-tokens.

        With the two known patterns, matching restarts at every space not followed by more whitespace, and at
        clause punctuation after an ASCII letter. Other patterns have no such guarantee, so texts are left unsplit.
        """
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        if self._goes_by_words:
            spaces = np.flatnonzero(texts.values[:-1] == ord(" "))
            is_boundary[spaces] = ~_MAY_START_WHITESPACE[texts.values[spaces + 1]]
            # The lookahead is invalid at a text's last byte because it reads into the next text.
            is_boundary[texts.offsets - 1] = False
            punctuation = np.flatnonzero(_ENDS_CLAUSE[texts.values[1:]]) + 1
            is_boundary[punctuation] = _IS_ASCII_LETTER[texts.values[punctuation - 1]]
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def _matches(self, words: pa.Array) -> pa.ListArray:
        """Return each word's pre-tokens. Most words are a single all-letter pre-token, detected in one Arrow pass."""
        letters = "[a-z]" if self.normalizer else r"\pL"
        is_alpha = (
            np.asarray(pc.match_substring_regex(words, f"^ ?{letters}+$"))
            & self._goes_by_words
        )
        alpha_words = words.filter(is_alpha)
        if self.pattern == WORD_END_PATTERN:
            alpha_words = pc.ascii_ltrim(alpha_words, " ")
        singletons = pa.ListArray.from_arrays(
            np.arange(len(alpha_words) + 1, dtype=np.int32),
            alpha_words.cast(pa.binary()),
        )
        indices = (
            np.where(
                is_alpha, np.cumsum(is_alpha), len(alpha_words) + np.cumsum(~is_alpha)
            )
            - 1
        )
        return pa.concat_arrays(
            [singletons, self._match_each(words.filter(~is_alpha))]
        ).take(indices)

    def _match_each(self, words: pa.Array) -> pa.ListArray:
        """Match each word, falling back to the slower reference engine in `tokenizers` for newer Unicode characters."""
        texts = words.to_numpy(zero_copy_only=False)
        matches = list(map(self._matcher(regex.compile(self.pattern).findall), texts))
        split = Split(Regex(self.pattern), "removed", invert=True).pre_tokenize_str
        fallback_matcher = self._matcher(
            lambda word: [pretoken for pretoken, _ in split(word)]
        )
        for index in np.flatnonzero(
            pc.match_substring_regex(words, _UNASSIGNED_CHAR_PATTERN)
        ):
            matches[index] = fallback_matcher(texts[index])
        return pa.array(matches, pa.list_(pa.binary()))

    def _matcher(
        self, find_all: Callable[[str], list[str]]
    ) -> Callable[[str], list[str]]:
        match_ordinary = (
            (lambda word: find_all(self.normalizer.normalize_str(word)))
            if self.normalizer
            else find_all
        )
        if not self.specials:
            return match_ordinary
        longest_first = sorted(self.specials, key=len, reverse=True)
        split_on_specials = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first))})"
        ).split
        first_characters = frozenset(special[0] for special in self.specials)

        def match_with_specials(word: str) -> list[str]:
            if first_characters.isdisjoint(word):
                return match_ordinary(word)
            parts = enumerate(split_on_specials(word))
            return [
                pretoken
                for index, part in parts
                for pretoken in ([part] if index % 2 else match_ordinary(part))
            ]

        return match_with_specials
