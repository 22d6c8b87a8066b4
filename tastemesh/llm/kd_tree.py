"""A KD-tree for batched maximum inner product search over one shard of integer vectors."""

import heapq
from itertools import count
from typing import NamedTuple

import numpy as np

MIN_SCORE = np.iinfo(np.int64).min


class Node(NamedTuple):
    """A tree node. ``corners`` is the bounding box of its ``rows``: the per-dimension maxima, then the minima."""

    rows: np.ndarray
    corners: np.ndarray
    children: tuple["Node", ...]


def build_tree(
    points: np.ndarray, leaf_rows: int, rows: np.ndarray | None = None
) -> Node:
    """Build a KD-tree, splitting at the median of the widest dimension until leaves have at most ``leaf_rows`` rows."""
    rows = np.arange(len(points)) if rows is None else rows
    node_points = points[rows]
    high = node_points.max(0)
    low = node_points.min(0)
    children = ()
    if len(rows) > leaf_rows:
        halves = np.array_split(
            rows[np.argsort(node_points[:, np.argmax(high - low)], kind="stable")], 2
        )
        children = tuple(build_tree(points, leaf_rows, half) for half in halves)
    return Node(rows, np.concatenate([high, low]), children)


class TopKCollector:
    """Tracks the top ``k`` (query, id, score) rows per query, and in ``floors`` the minimum score needed to qualify."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self.floors, self._k = min_scores.copy(), k
        self._found = [np.empty((3, 0), np.int64)]
        self._n_unranked = 0

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        self._found.append(np.stack([queries, ids, scores]))
        self._n_unranked += len(queries)
        # Ranking sorts all candidates, so defer it until enough new ones have accumulated.
        if 2 * self._n_unranked >= self._k * len(self.floors):
            self.ranked()

    def ranked(self) -> np.ndarray:
        queries, ids, scores = candidates = np.concatenate(self._found, axis=1)
        queries, _, scores = candidates = candidates[
            :, np.lexsort((ids, -scores, queries))
        ]
        ranks = np.arange(len(queries)) - np.searchsorted(queries, queries)
        self.floors[queries[ranks == self._k - 1]] = scores[ranks == self._k - 1]
        self._found, self._n_unranked = [candidates[:, ranks < self._k]], 0
        return self._found[0]


def search_tree(
    root: Node,
    points: np.ndarray,
    ids: np.ndarray,
    queries: np.ndarray,
    query_ids: np.ndarray,
    top_k: TopKCollector,
) -> int:
    """Offer every point that could qualify to ``top_k``, and return the number of scores computed.

    This is a best-first branch-and-bound search. A node's upper bound uses its bounding box maximum where
    the query is positive and its minimum elsewhere. The node with the highest bound is expanded next, for
    the queries whose k-th score it still reaches. Equal bounds are not pruned, as a tie may have a smaller id.
    """
    split_queries = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
    tiebreaker, n_scored = count(), 0
    heap = [
        (
            0,
            next(tiebreaker),
            root,
            np.arange(len(queries)),
            split_queries @ root.corners,
        )
    ]
    while heap:
        _, _, node, active, bounds = heapq.heappop(heap)
        active = active[bounds >= top_k.floors[active]]
        if not len(active):
            continue
        if node.children:
            child_bounds = (
                np.array([child.corners for child in node.children])
                @ split_queries[active].T
            )
            for child, bounds in zip(node.children, child_bounds):
                heapq.heappush(
                    heap, (-bounds.max(), next(tiebreaker), child, active, bounds)
                )
            continue
        scores = (queries[active] @ points[node.rows].T).astype(np.int64)
        query_idx, point_idx = np.nonzero(scores >= top_k.floors[active, None])
        is_not_self = query_ids[active[query_idx]] != ids[node.rows[point_idx]]
        query_idx = query_idx[is_not_self]
        point_idx = point_idx[is_not_self]
        top_k.offer(
            active[query_idx], ids[node.rows[point_idx]], scores[query_idx, point_idx]
        )
        n_scored += scores.size
    return n_scored
