"""Convert documents to sets of hashed word shingles, and find the shingles shared between documents.

Nearly all shingles in a corpus occur once. They count towards a set's size but never match, so a similarity
join needs only the shared ones. Shingles are shuffled into buckets, which return only those that are shared.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from touchline.llm.batches import chunk_slices, split_words
from touchline.llm.parcels import PACKED_RECORDS_SCHEMA, Route, unpack_records
from touchline.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from touchline.session import shuffle_partitions

# Target bytes of source text per shingle bucket.
_BUCKET_TEXT_BYTES = 16 * 2**20

# Record types. Keyed by shingle: its only document in a chunk (_LONE), or a flag that it has several (_REPEATED).
# Keyed by document: a shared shingle (_SHARED), or the size of its shingle set (_SIZE).
_LONE, _REPEATED, _SHARED, _SIZE = range(4)


def shared_shingles(documents: DataFrame, width: int, text_bytes: int) -> DataFrame:
    """Return the shingle set `size` and sorted `shared` shingles for each unique `node` and its non-null `text`.

    A shingle found in several documents of a chunk is marked as shared map-side and emitted to its bucket
    once per chunk, so even a passage that appears in a third of all documents does not skew the shuffle.
    """
    num_buckets = max(
        shuffle_partitions(documents.sparkSession),
        math.ceil(text_bytes / _BUCKET_TEXT_BYTES),
    )
    route = Route.to_at_least(num_buckets)
    # Sort so that a retried task builds the same chunks and emits the same records.
    sorted_documents = documents.select("node", "text").sortWithinPartitions("node")
    emitted = sorted_documents.mapInArrow(
        partial(_emit_shingles, width, route), PACKED_RECORDS_SCHEMA
    )
    resolved = route.deliver(
        emitted, partial(_resolve_shared_shingles, route), PACKED_RECORDS_SCHEMA
    )
    return route.deliver(
        resolved,
        _assemble_shingle_sets,
        "node bigint, size bigint, shared array<bigint>",
    )


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the distinct 64-bit hashes of each text's `width`-word shingles, after ASCII lowercasing.

    A text with fewer than `width` words produces one shingle, and a text with no words produces none.
    """
    words, codes = split_words(pc.ascii_lower(texts))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)), np.uint64
    )
    padding = np.where(codes.lengths > 0, np.maximum(width - codes.lengths, 0), 0)
    padded_hashes = np.insert(
        word_hashes[codes.values], np.repeat(codes.offsets[1:], padding), 0
    )

    hashes = np.zeros(max(len(padded_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes += padded_hashes[offset : offset + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 32
    lengths = codes.lengths + padding
    counts = np.maximum(lengths - width + 1, 0)
    shingles = Ragged(
        hashes.view(np.int64)[concat_ranges(lengths_to_offsets(lengths)[:-1], counts)],
        lengths_to_offsets(counts),
    )

    shingles.sort_rows()
    is_first_occurrence = np.diff(shingles.values, prepend=0) != 0
    is_first_occurrence[shingles.starts[counts > 0]] = True
    return shingles.where(is_first_occurrence)


def _emit_shingles(
    width: int, route: Route, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for documents in (
        batch[chunk] for batch in batches for chunk in chunk_slices(batch["text"])
    ):
        nodes = documents["node"].to_numpy()
        shingles = shingle_sets(documents["text"], width)
        repeated = _repeated_values(shingles.values)
        shingle_nodes = np.repeat(nodes, shingles.lengths)
        is_shared = _is_in(shingles.values, repeated)
        records = {
            _LONE: (shingles.values[~is_shared], shingle_nodes[~is_shared]),
            _REPEATED: (repeated, np.zeros_like(repeated)),
            _SHARED: (shingle_nodes[is_shared], shingles.values[is_shared]),
            _SIZE: (nodes, shingles.lengths),
        }
        yield from route.pack(records).to_batches()


def _resolve_shared_shingles(route: Route, parcels: pa.Table) -> pa.Table:
    """Mark per-chunk singleton shingles as shared if other chunks contain them, and forward document-keyed records."""
    (singletons, singleton_nodes), (repeated, _), (nodes, shared) = (
        unpack_records(parcels, kind) for kind in (_LONE, _REPEATED, _SHARED)
    )
    is_shared = _is_in(singletons, _repeated_values(np.append(singletons, repeated)))
    shared_records = np.append(nodes, singleton_nodes[is_shared]), np.append(
        shared, singletons[is_shared]
    )
    return route.pack({_SHARED: shared_records, _SIZE: unpack_records(parcels, _SIZE)})


def _assemble_shingle_sets(parcels: pa.Table) -> pa.Table:
    (nodes, sizes), (shingle_nodes, shingles) = unpack_records(
        parcels, _SIZE
    ), unpack_records(parcels, _SHARED)
    node_order = np.argsort(nodes)
    shingle_order = np.argsort(shingle_nodes)
    shared = Ragged(
        shingles[shingle_order],
        np.append(
            np.searchsorted(shingle_nodes[shingle_order], nodes[node_order]),
            len(shingle_nodes),
        ),
    )
    shared.sort_rows()
    return pa.table(
        {
            "node": nodes[node_order],
            "size": sizes[node_order],
            "shared": shared.to_lists(),
        }
    )


def _repeated_values(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return pc.unique(
        sorted_values[1:][sorted_values[1:] == sorted_values[:-1]]
    ).to_numpy()


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)
