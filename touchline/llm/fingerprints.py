"""Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, Bioinformatics 2019), using only SQL functions.

Plain MinHash treats a text as a set, so it cannot detect reordered or repeated paragraphs. Order MinHash
numbers the occurrences of each k-mer, and each sketch hashes its few lowest-ranked k-mers in text order.
Two texts therefore match in many sketches only if their edit distance is small.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.llm.expressions import count_below, let
from touchline.llm.tables import sanitize_text

# Scripts written without spaces: Thai and Lao, Burmese, Khmer, and Chinese and Japanese.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{2E80}-\x{9FFF}"
)
_SYMBOL_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"

# An entry packs a k-mer's hash (high bits) and text position (low bits) into one long, so entries sort by
# hash, then position. The low bits are wide enough to index any Spark array.
_POSITION_MASK = 2**28 - 1


def order_minhash(
    text: Column | str, k: int = 2, tuple_size: int = 2, sketches: int = 64
) -> Column:
    """Compute the signature of each full text as an `array<int>` with one hash per sketch.

    A k-mer is `k` consecutive words, or characters in a script without spaces. All sketches share one hash
    ring, and each ranks the k-mers clockwise from its own starting point. Each ranking is a random
    permutation, but they all share one sort, so a text of n words takes O(n log n) time.

    A text with fewer than `k` words is one k-mer, and one with fewer than `tuple_size` k-mers uses all of them.
    Null, empty and blank texts share one signature. Rows are processed independently, without a shuffle.
    """
    if min(k, tuple_size, sketches) < 1:
        raise ValueError("k, tuple_size and sketches must be positive")
    points = F.expr(
        f"array({', '.join(f'{2**64 * index // sketches - 2**63}L' for index in range(sketches))})"
    )

    def build_signature(kmers: Column) -> Column:
        def build_sketch(ring: Column, start: Column) -> Column:
            positions = F.array(
                *(
                    _entry_position(ring[(start + i) % F.size(ring)])
                    for i in range(tuple_size)
                )
            )
            sorted_positions = F.sort_array(F.array_distinct(positions))
            return F.hash(
                F.transform(sorted_positions, lambda pos: _entry_hash(kmers[pos]))
            )

        return let(
            F.sort_array(let(F.sort_array(kmers), _numbered)),
            lambda ring: F.transform(
                F.transform(points, lambda point: count_below(ring, point)),
                lambda start: build_sketch(ring, start),
            ),
        )

    symbols = F.regexp_extract_all(sanitize_text(text), F.lit(_SYMBOL_PATTERN), 0)
    return let(let(symbols, lambda tokens: _kmers(tokens, k)), build_signature)


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching sketches in two signatures: 1 for equal texts, near 0 for unrelated ones."""
    matches = F.zip_with(left, right, lambda x, y: x == y)
    return F.size(F.array_remove(matches, False)) / F.size(left)


def signature_to_hex(signature: Column | str) -> Column:
    """Format a signature as lowercase hexadecimal, with eight digits per sketch."""
    digits = F.transform(
        signature,
        lambda sketch: F.substring(F.hex(sketch.cast("bigint") + 2**33), -8, 8),
    )
    return F.lower(F.array_join(digits, ""))


def _kmers(symbols: Column, k: int) -> Column:
    """Return a packed entry for each k-mer, in text order."""
    positions = F.sequence(F.lit(0), F.greatest(F.size(symbols) - k, F.lit(0)))
    return F.transform(
        positions,
        lambda pos: _pack_entry(
            F.xxhash64(*(F.get(symbols, pos + i) for i in range(k))), pos
        ),
    )


def _numbered(ordered: Column) -> Column:
    """Rehash each k-mer with its occurrence index. The entries must be sorted so that duplicates are adjacent."""

    def rehash(entry: Column, index: Column) -> Column:
        is_repeat = F.get(ordered, index - 1) >= _entry_hash(entry)
        occurrence = F.when(
            is_repeat, index - count_below(ordered, _entry_hash(entry))
        ).otherwise(0)
        return _pack_entry(
            F.xxhash64(_entry_hash(entry), occurrence), _entry_position(entry)
        )

    return F.transform(ordered, rehash)


def _pack_entry(hash_value: Column, position: Column) -> Column:
    return _entry_hash(hash_value).bitwiseOR(position.cast("bigint"))


def _entry_hash(entry: Column) -> Column:
    return entry.bitwiseAND(~_POSITION_MASK)


def _entry_position(entry: Column) -> Column:
    return entry.bitwiseAND(_POSITION_MASK)
