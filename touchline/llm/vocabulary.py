"""Load a public byte-pair encoding (BPE) vocabulary as NumPy lookup tables that are serialized with the tasks."""

import base64
import heapq
import json
import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from touchline.llm.pretokens import BYTE_LEVEL_PATTERN, PreTokenizer
from touchline.llm.ragged import Ragged

NO_MERGE = np.iinfo(np.int32).max
# Sentinel symbol that is never merged.
PAD = -1
# Vectorized merging is quadratic in pre-token length, so longer pre-tokens use a heap instead.
MAX_BATCHED_LENGTH = 1024


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return Path(folder, name)


class PairRanks:
    """A linear-probing hash table that maps token id pairs to merge ranks, with vectorized lookups."""

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray):
        self._bits = max(4, (4 * len(ranks)).bit_length())
        keys = self._keys(left, right)
        order = np.argsort(self._homes(keys), kind="stable")
        # Insert entries in home slot order, each in the first free slot at or after its home slot.
        steps = np.arange(len(keys))
        slots = np.maximum.accumulate(self._homes(keys[order]) - steps) + steps
        size = max(2**self._bits, slots.max(initial=0)) + 2
        self._stored_keys = np.zeros(size, np.int64)
        self._stored_ranks = np.full(size, NO_MERGE, np.int32)
        self._stored_keys[slots], self._stored_ranks[slots] = keys[order], ranks[order]

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or `NO_MERGE` if it has none."""
        keys = self._keys(left, right).ravel()
        slots = self._homes(keys)
        ranks = self._stored_ranks[slots]
        probing = np.flatnonzero(
            (ranks != NO_MERGE) & (self._stored_keys[slots] != keys)
        )
        while len(probing):
            slots[probing] += 1
            probe_slots = slots[probing]
            ranks[probing] = self._stored_ranks[probe_slots]
            probing = probing[
                (ranks[probing] != NO_MERGE)
                & (self._stored_keys[probe_slots] != keys[probing])
            ]
        return ranks.reshape(left.shape)

    def as_dict(self) -> dict[tuple[int, int], int]:
        occupied = self._stored_ranks != NO_MERGE
        left, right = np.divmod(self._stored_keys[occupied], 2**32)
        return dict(
            zip(
                zip(left.tolist(), right.tolist()),
                self._stored_ranks[occupied].tolist(),
            )
        )

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) << 32) + right

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        return (
            (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            >> np.uint64(64 - self._bits)
        ).view(np.int64)


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for encoding and decoding. Their size depends on the vocabulary file, not the corpus."""

    pretokenizer: PreTokenizer
    token_bytes: Ragged
    byte_ids: np.ndarray
    # Ids for the last byte of a pre-token; these differ from `byte_ids` if there is an end-of-word suffix.
    last_byte_ids: np.ndarray
    ranks: PairRanks
    id_of_rank: np.ndarray
    # Whether every merge ranks after all merges that produce its two inputs.
    merges_in_order: bool
    # Pre-tokens that map directly to a single token, without merging.
    whole_tokens: pa.Array
    whole_token_ids: pa.Array

    def whole_ids(self, pretokens: pa.Array) -> np.ndarray:
        """Return the id of each pre-token that needs no merging, and `PAD` for the others."""
        return (
            self.whole_token_ids.take(pc.index_in(pretokens, self.whole_tokens))
            .fill_null(PAD)
            .to_numpy()
        )

    def initial_symbols(self, pretokens: pa.Array) -> Ragged:
        """Map each byte of each pre-token to its token id."""
        raw = Ragged.of_bytes(pretokens)
        symbols = self.byte_ids[raw.values]
        last_positions = raw.offsets[1:][raw.lengths > 0] - 1
        symbols[last_positions] = self.last_byte_ids[raw.values[last_positions]]
        return Ragged(symbols, raw.offsets)

    def merge_long(self, sequences: Ragged) -> list[list[int]]:
        """Merge sequences one at a time, lowest rank and leftmost first, in O(n log n) each."""
        if not len(sequences):
            return []
        ranks = self.ranks.as_dict()
        id_of_rank = self.id_of_rank.tolist()
        rows = np.split(sequences.values, sequences.offsets[1:-1])
        return [_merge_by_heap(row.tolist(), ranks, id_of_rank) for row in rows]


def load_rank_file(path: str | Path, pattern: str = BYTE_LEVEL_PATTERN) -> Vocabulary:
    """Load a `.tiktoken` file. Two tokens merge if their concatenation is a token, whose id is the merge rank."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ids = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    merges = [
        (ids[token[:split_pos]], ids[token[split_pos:]], rank, rank)
        for token, rank in ids.items()
        for split_pos in range(1, len(token))
        if token[:split_pos] in ids and token[split_pos:] in ids
    ]
    byte_ids = [ids[bytes([byte])] for byte in range(256)]
    id_to_bytes = {rank: token for token, rank in ids.items()}
    return _build_vocabulary(
        PreTokenizer(pattern), id_to_bytes, byte_ids, byte_ids, merges, ids
    )


def load_tokenizer_file(path: str | Path) -> Vocabulary:
    """Load a byte-level BPE from a `tokenizers` JSON file. Special tokens in a text are encoded as their ids.

    Options that would make that library produce different ids from these tables are rejected.
    """
    source = Path(path).read_text(encoding="utf-8")
    spec = json.loads(source)
    model, added = spec["model"], spec["added_tokens"]
    unsupported = [
        option
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(option)
    ]
    unsupported += [
        flag
        for flag in ("single_word", "lstrip", "rstrip", "normalized")
        if any(t[flag] for t in added)
    ]
    if model["type"] != "BPE" or unsupported:
        raise ValueError(
            f"{path} is no plain BPE: it uses {', '.join(unsupported) or model['type']}"
        )

    ids = model["vocab"]
    word_suffix = model.get("end_of_word_suffix") or ""
    alphabet = _byte_alphabet()
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        (ids[left], ids[right], rank, ids[left + right])
        for rank, (left, right) in enumerate(pairs)
    ]
    byte_decoder = str.maketrans(alphabet, bytes(range(256)).decode("latin-1"))
    id_to_bytes = {
        token_id: token.translate(byte_decoder).encode("latin-1")
        for token, token_id in ids.items()
    }
    special_tokens = {token["content"].encode(): token["id"] for token in added}
    normalizer = Tokenizer.from_str(source).normalizer if spec["normalizer"] else None
    return _build_vocabulary(
        PreTokenizer(
            _split_pattern(spec["pre_tokenizer"]),
            tuple(token["content"] for token in added),
            normalizer,
        ),
        id_to_bytes | {token_id: token for token, token_id in special_tokens.items()},
        [ids[char] for char in alphabet],
        [ids[char + word_suffix] for char in alphabet],
        merges,
        special_tokens,
    )


def _byte_alphabet() -> str:
    """Return the character encoding each byte in the JSON format: itself if visible, else one from U+0100 onward."""
    placeholders = map(chr, range(256, 512))
    return "".join(
        c if c.isprintable() and c != " " else next(placeholders)
        for c in map(chr, range(256))
    )


def _split_pattern(spec: dict | None) -> str:
    match (spec or {}).get("pretokenizers", [spec]):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"This pre-tokenizer is not supported: {spec}")


def _build_vocabulary(
    pretokenizer: PreTokenizer,
    id_to_bytes: Mapping[int, bytes],
    byte_ids: Sequence[int],
    last_byte_ids: Sequence[int],
    merges: Sequence[tuple[int, int, int, int]],
    whole_tokens: Mapping[bytes, int],
) -> Vocabulary:
    """Build the lookup tables. Each entry of `merges` is (left id, right id, rank, merged id)."""
    size = max(id_to_bytes) + 1
    left, right, ranks, merged_ids = np.array(merges, np.int32).reshape(-1, 4).T
    id_of_rank = np.zeros(ranks.max(initial=0) + 1, np.int32)
    max_rank_by_id = np.full(size, -1)
    id_of_rank[ranks] = merged_ids
    np.maximum.at(max_rank_by_id, merged_ids, ranks)
    return Vocabulary(
        pretokenizer=pretokenizer,
        token_bytes=Ragged.of_bytes(
            pa.array(
                [id_to_bytes.get(token_id) for token_id in range(size)], pa.binary()
            )
        ),
        byte_ids=np.array(byte_ids, np.int32),
        last_byte_ids=np.array(last_byte_ids, np.int32),
        ranks=PairRanks(left, right, ranks),
        id_of_rank=id_of_rank,
        merges_in_order=bool(
            (ranks > np.maximum(max_rank_by_id[left], max_rank_by_id[right])).all()
        ),
        whole_tokens=pa.array(list(whole_tokens), pa.binary()),
        whole_token_ids=pa.array(list(whole_tokens.values()), pa.int32()),
    )


def _merge_by_heap(
    symbols: list[int], ranks: Mapping[tuple[int, int], int], id_of_rank: Sequence[int]
) -> list[int]:
    """Apply merges to a linked list whose ends share one `PAD` sentinel, skipping stale heap entries."""
    symbols = [*symbols, PAD]
    prev_pos = list(range(-1, len(symbols) - 1))
    next_pos = list(range(1, len(symbols) + 1))
    heap = [
        (ranks[pair], pos)
        for pos, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in ranks
    ]
    heapq.heapify(heap)
    while heap:
        rank, pos = heapq.heappop(heap)
        right_pos = next_pos[pos]
        if ranks.get((symbols[pos], symbols[right_pos])) != rank:
            continue
        symbols[pos], symbols[right_pos] = id_of_rank[rank], PAD
        next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
        for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
            if (pair := (symbols[left], symbols[right])) in ranks:
                heapq.heappush(heap, (ranks[pair], left))
    return [symbol for symbol in symbols if symbol != PAD]
