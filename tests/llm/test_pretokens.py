"""Test that the pre-tokenizer's fast paths do not change its output."""

import random
import sys

import pyarrow as pa
import pyarrow.compute as pc
import pytest
import regex
from tokenizers import Regex, normalizers

from touchline.llm.pretokens import BYTE_LEVEL_PATTERN, WORD_END_PATTERN, PreTokenizer

LOWERCASE_NORMALIZER = normalizers.Sequence(
    [normalizers.NFC(), normalizers.Lowercase()]
)


def pretokenize(pretokenizer: PreTokenizer, texts: list[str]) -> list[list[str]]:
    split = pretokenizer.split(pa.array(texts, pa.string()))
    decoded = [pretoken.decode() for pretoken in split.pretokens.to_pylist()]
    return [
        [decoded[code] for code in codes]
        for codes in split.texts.substitute(split.words).to_lists().to_pylist()
    ]


@pytest.mark.parametrize("pattern", [BYTE_LEVEL_PATTERN, WORD_END_PATTERN, r"\S{1,3}"])
@pytest.mark.parametrize(
    "normalizer",
    [
        None,
        LOWERCASE_NORMALIZER,
        normalizers.Replace(Regex(r"\s+"), " "),
        normalizers.Strip(),
    ],
)
def test_split_matches_regex_on_full_text(pattern, normalizer):
    rng = random.Random(0)
    fragments = [
        *"  .,;:!?'\n\t-7",
        "word",
        "Word",
        "s",
        "ll",
        "é",
        "e\u0301",
        "ΟΔΟΣ",
        "語",
        "\u00a0",
        "😀",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)]
    normalize = normalizer.normalize_str if normalizer else str
    for batch in (texts, ["only plain words"], ["12 34"], [""]):
        expected = [regex.findall(pattern, normalize(text)) for text in batch]
        assert (
            pretokenize(PreTokenizer(pattern, normalizer=normalizer), batch) == expected
        )


def test_trailing_whitespace_does_not_depend_on_next_text():
    assert pretokenize(PreTokenizer(BYTE_LEVEL_PATTERN), ["a   ", "b\n ", "c"]) == [
        ["a", "   "],
        ["b", "\n "],
        ["c"],
    ]


@pytest.mark.parametrize("special", ["STOP", "<end.of>", "<end of>", "<end>"])
def test_matches_special_tokens_with_arbitrary_characters(special):
    actual = pretokenize(
        PreTokenizer(BYTE_LEVEL_PATTERN, (special,)), [f"one{special}two three."]
    )
    assert actual == [["one", special, "two", " three", "."]]


def test_regex_letter_class_covers_arrow_letter_class():
    characters = pa.array(
        [
            chr(codepoint)
            for codepoint in range(sys.maxunicode + 1)
            if not 0xD800 <= codepoint < 0xE000
        ]
    )
    letters = characters.filter(pc.match_substring_regex(characters, r"\pL"))
    assert regex.fullmatch(r"\p{L}+", "".join(letters.to_pylist()))
