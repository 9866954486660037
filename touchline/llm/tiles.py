"""The task-local step of the grouped prefix join. Processes one tile: the groups of two blocks of bounded size."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from touchline.llm.ragged import Ragged, bounded_slices, lengths_to_offsets

LINKS_SCHEMA = "node bigint, root bigint, links bigint"

# Enumerating one pair costs about as much as this many cells of a matrix product.
_CELLS_PER_PAIR = 400
_PAIRS_PER_BATCH = 2**20
_CELLS_PER_BATCH = 2**21


def join_tile(groups: pa.Table, threshold: Fraction) -> pa.Table:
    """Filter the group pairs between blocks `low` and `high`, then expand and verify their members.

    Pairs are never emitted. The result has one row per linked member, with the number of documents it links to
    in this tile and the `root` of its connected component within the tile.
    """
    low, high, block, size, n_shared = (
        groups[name].to_numpy() for name in ("low", "high", "block", "size", "n_shared")
    )
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    prefixes = Ragged.of_lists(groups["prefix"].combine_chunks())
    overlap_ratio = threshold / (1 + threshold)
    min_overlap = -(
        -(size[left, None] + size[right])
        * overlap_ratio.numerator
        // overlap_ratio.denominator
    )
    candidates = np.minimum(n_shared[left, None], n_shared[right]) >= min_overlap
    candidates &= intersection_sizes(prefixes.take(left), prefixes.take(right)) > 0

    member_lists = groups["members"].combine_chunks()
    nodes, copies, shingles = member_lists.flatten().flatten()
    nodes = nodes.to_numpy()
    copies = copies.to_numpy()
    sets = Ragged.of_lists(shingles)
    members = Ragged(
        np.arange(len(nodes)),
        lengths_to_offsets(member_lists.value_lengths().to_numpy()),
    )
    rows = np.flatnonzero(candidates.any(axis=1))
    columns = np.flatnonzero(candidates.any(axis=0))
    left_members = members.take(left[rows])
    right_members = members.take(right[columns])
    group_index = np.ix_(
        np.repeat(rows, left_members.lengths), np.repeat(columns, right_members.lengths)
    )
    left_members = left_members.values
    right_members = right_members.values
    verified = (
        intersection_sizes(sets.take(left_members), sets.take(right_members))
        >= min_overlap[group_index]
    )
    adjacency = (
        candidates[group_index] & verified & (left_members[:, None] != right_members)
    )

    n_links = np.zeros(len(nodes), np.int64)
    n_links[left_members], n_links[right_members] = (
        adjacency @ copies[right_members],
        copies[left_members] @ adjacency,
    )
    roots = _find_component_roots(len(nodes), left_members, right_members, adjacency)
    return pa.table({"node": nodes, "root": nodes[roots], "links": n_links}).filter(
        n_links > 0
    )


def intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the intersection size of each left set with each right set.

    The few pairs that share a rare value are enumerated from an inverted index. Values shared by many pairs,
    as among near-duplicates, are counted by multiplying two indicator matrices.
    """
    values, codes = np.unique(
        np.concatenate([left.values, right.values]), return_inverse=True
    )
    left, right = Ragged(codes[: len(left.values)], left.offsets), Ragged(
        codes[len(left.values) :], right.offsets
    )
    left_freq, right_freq = (
        np.bincount(side.values, minlength=len(values)) for side in (left, right)
    )
    counts = np.zeros((len(left), len(right)), np.int64)
    is_common = left_freq * right_freq * _CELLS_PER_PAIR > counts.size

    inverted_index = Ragged(
        right.row_of_values()[np.argsort(right.values)], lengths_to_offsets(right_freq)
    )
    rare = left.where(~is_common[left.values])
    row_starts = rare.row_of_values() * len(right)
    for batch in bounded_slices(right_freq[rare.values], _PAIRS_PER_BATCH):
        postings = inverted_index.take(rare.values[batch])
        cells = np.repeat(row_starts[batch], postings.lengths) + postings.values
        counts += np.bincount(cells, minlength=counts.size).reshape(counts.shape)

    common = np.flatnonzero(is_common)
    width = _CELLS_PER_BATCH // max(*counts.shape, 1)
    for start in range(0, len(common), width):
        lhs, rhs = (
            _indicator_matrix(side, common[start : start + width], len(values))
            for side in (left, right)
        )
        counts += (lhs @ rhs.T).astype(np.int64)
    return counts


def _indicator_matrix(
    sets: Ragged, selected_values: np.ndarray, n_values: int
) -> np.ndarray:
    """Build a 0/1 membership matrix with one row per set and one column per selected value."""
    value_to_column = np.full(n_values, len(selected_values))
    value_to_column[selected_values] = np.arange(len(selected_values))
    matrix = np.zeros((len(sets), len(selected_values) + 1), np.float32)
    matrix[sets.row_of_values(), value_to_column[sets.values]] = 1
    return matrix[:, :-1]


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Label each member with the lowest index in its component. Labels only decrease, so propagation terminates."""
    roots, previous_roots = np.arange(n_nodes), None
    while not np.array_equal(roots, previous_roots):
        previous_roots = roots.copy()
        for dst, src, matrix in ((left, right, adjacency), (right, left, adjacency.T)):
            roots[dst] = np.minimum(
                roots[dst],
                np.where(matrix, roots[src], n_nodes).min(axis=1, initial=n_nodes),
            )
        roots = roots[roots]
    return roots
