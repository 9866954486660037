"""Per-shard ball tree for maximum inner product search (Ram and Gray, KDD 2012)."""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

LEAST_SCORE = np.iinfo(np.int64).min
_GREATEST_SCORE = np.iinfo(np.int64).max
_LEAF_ROWS = 128
# Relative padding added to each radius, far larger than any floating-point error in a bound.
_MARGIN = 1e-9


@dataclass(frozen=True)
class BallTree:
    """Array-backed ball tree. Node 1 is the root; children `2n` and `2n + 1` each hold half of node `n`'s rows."""

    ids: np.ndarray
    points: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> BallTree:
        """Build the tree by splitting each node at the median along the axis between two distant pivots."""
        num_nodes = 2 << ((len(ids) - 1) // _LEAF_ROWS).bit_length()
        centres = np.zeros((num_nodes, points.shape[1]))
        radii = np.zeros(num_nodes)
        order = np.argsort(ids)
        stack = [(1, 0, len(ids))]
        while stack:
            node, start, stop = stack.pop()
            node_points = points[order[start:stop]].astype(np.float64)
            centres[node] = node_points.mean(axis=0)
            distances = np.linalg.norm(node_points - centres[node], axis=1)
            radii[node] = distances.max() + _MARGIN * (
                distances.max() + np.linalg.norm(centres[node])
            )
            if stop - start > _LEAF_ROWS:
                pivot_a = node_points[distances.argmax()]
                pivot_b = node_points[
                    np.linalg.norm(node_points - pivot_a, axis=1).argmax()
                ]
                order[start:stop] = order[start:stop][
                    np.argsort(node_points @ (pivot_b - pivot_a), kind="stable")
                ]
                stack += _split_node(node, start, stop)
        return cls(ids[order], points[order], centres, radii)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find each query's top `k` rows that meet its minimum score, excluding rows with the query's own id.

        Returns the query index, row id and score of each hit. Queries traverse the tree as one batch, highest
        upper bound first. A node is pruned for a query if its bound is below that query's current kth-best score.
        """
        float_queries = queries.astype(np.float64)
        norms = np.linalg.norm(float_queries, axis=1)
        dtype = _select_exact_dtype(
            norms.max(initial=0) * (np.linalg.norm(self.centres[1]) + self.radii[1])
        )
        queries = queries.astype(dtype)
        points = self.points.astype(dtype)
        top_k = _TopKBuffer(self.ids, query_ids, min_scores, k)

        heap = [
            (
                0.0,
                (1, 0, len(self.ids)),
                np.arange(len(queries)),
                np.full(len(queries), np.inf),
            )
        ]
        while heap:
            _, (node, start, stop), active, bounds = heapq.heappop(heap)
            active = active[bounds >= top_k.kth_scores[active]]
            if not len(active):
                continue
            if stop - start <= _LEAF_ROWS:
                top_k.offer(
                    active,
                    slice(start, stop),
                    queries.take(active, axis=0) @ points[start:stop].T,
                )
                continue
            children = slice(2 * node, 2 * node + 2)
            child_bounds = self.centres[children] @ float_queries.take(
                active, axis=0
            ).T + np.outer(self.radii[children], norms[active])
            for child, bounds in zip(
                _split_node(node, start, stop), np.maximum(child_bounds, LEAST_SCORE)
            ):
                heapq.heappush(heap, (-bounds.max(), child, active, bounds))
        return top_k.hits()


class _TopKBuffer:
    """Running top-k rows per query, by descending score. Empty slots hold the query's minimum score."""

    def __init__(
        self, ids: np.ndarray, query_ids: np.ndarray, min_scores: np.ndarray, k: int
    ):
        # Rows are identified by the rank of their id in sorted order, which also breaks ties.
        self._ids = np.sort(ids)
        self._id_places = np.argsort(np.argsort(ids))
        self._vacant = len(ids)
        self._scores, self._places = np.repeat(min_scores[:, None], k, axis=1), np.full(
            (len(min_scores), k), self._vacant
        )
        self._query_ids, self.kth_scores = query_ids, self._scores[:, -1]

    def offer(self, query_idx: np.ndarray, rows: slice, scores: np.ndarray) -> None:
        if scores.dtype == object:
            scores = np.clip(scores, LEAST_SCORE, _GREATEST_SCORE)
        can_improve = scores.max(axis=1).astype(np.int64) >= self.kth_scores[query_idx]
        query_idx, id_ranks = query_idx[can_improve], self._id_places[rows]
        not_self = self._query_ids[query_idx, None] != self._ids[id_ranks]
        scores = np.hstack(
            [
                self._scores[query_idx],
                np.where(not_self, scores[can_improve].astype(np.int64), LEAST_SCORE),
            ]
        )
        id_ranks = np.hstack(
            [self._places[query_idx], np.where(not_self, id_ranks, self._vacant)]
        )
        order = np.lexsort((id_ranks, ~scores))[:, : self._scores.shape[1]]
        self._scores[query_idx], self._places[query_idx] = (
            np.take_along_axis(arr, order, 1) for arr in (scores, id_ranks)
        )

    def hits(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        occupied = self._places != self._vacant
        return (
            np.nonzero(occupied)[0],
            self._ids[self._places[occupied]],
            self._scores[occupied],
        )


def _split_node(node: int, start: int, stop: int) -> list[tuple[int, int, int]]:
    middle = (start + stop) // 2
    return [(2 * node, start, middle), (2 * node + 1, middle, stop)]


def _select_exact_dtype(max_product: float) -> type:
    """Return the fastest dtype that exactly represents every partial sum of an integer inner product."""
    return (
        np.float32
        if max_product < 2**23
        else np.float64 if max_product < 2**52 else object
    )
