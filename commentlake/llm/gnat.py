"""Geometric near-neighbour access tree (GNAT; Brin, 1995) for exact nearest-neighbour search over a codebook.

Entries and queries are integer vectors. Lower distance bounds are rounded down and upper bounds up, and a subtree is
pruned only if it is strictly further than the best entry so far, so pruning never discards a tie.
"""

from typing import NamedTuple

import numpy as np

_MAX_DISTANCE = np.iinfo(np.int64).max


class _Node(NamedTuple):
    """A tree node: split points in ascending index order, and one subtree per split point listed in ``owners``.

    Each subtree holds the entries nearest to its split point. The distance from split point ``i`` to any entry of
    subtree ``j`` is between ``lows[j][i]`` and ``highs[j][i]``.
    """

    splits: np.ndarray
    owners: np.ndarray
    children: list["_Node"]
    lows: list[np.ndarray]
    highs: list[np.ndarray]


class NearestNeighbours(NamedTuple):
    """Per-query search results: nearest entry index, squared distance to it, and number of entries compared."""

    entries: np.ndarray
    errors: np.ndarray
    comparisons: np.ndarray


class Gnat:
    """GNAT index over the rows of ``entries``, with up to ``degree`` split points per node."""

    def __init__(self, entries: np.ndarray, degree: int = 8):
        self.entries = entries.astype(np.int64)
        self._degree = degree
        self._root = self._build(
            np.arange(len(entries)), squared_distances(self.entries, self.entries)
        )

    def search(self, queries: np.ndarray) -> NearestNeighbours:
        """Find the nearest entry for each row of ``queries``, breaking ties by lowest index."""
        count = len(queries)
        best = NearestNeighbours(
            np.zeros(count, np.int64),
            np.full(count, _MAX_DISTANCE),
            np.zeros(count, np.int64),
        )
        self._visit(self._root, queries.astype(np.int64), np.arange(count), best)
        return best

    def _build(self, indices: np.ndarray, sq_dists: np.ndarray) -> _Node:
        """Build the subtree for ``indices``, choosing split points by farthest-first traversal."""
        is_split = np.zeros(len(indices), bool)
        min_sq_dists = np.full(len(indices), _MAX_DISTANCE)
        for _ in range(min(self._degree, len(indices))):
            farthest = np.where(is_split, -1, min_sq_dists).argmax()
            is_split[farthest], min_sq_dists = True, np.minimum(
                min_sq_dists, sq_dists[indices[farthest], indices]
            )
        splits = indices[is_split]
        remaining = indices[~is_split]
        split_sq_dists = sq_dists[np.ix_(remaining, splits)]
        nearest = split_sq_dists.argmin(axis=1)
        owners = np.unique(nearest)
        masks = [nearest == owner for owner in owners]
        lower, upper = _sqrt_bounds(split_sq_dists)
        lows = [lower[mask].min(axis=0) for mask in masks]
        highs = [upper[mask].max(axis=0) for mask in masks]
        return _Node(
            splits,
            owners,
            [self._build(remaining[mask], sq_dists) for mask in masks],
            lows,
            highs,
        )

    def _visit(
        self,
        node: _Node,
        queries: np.ndarray,
        rows: np.ndarray,
        best: NearestNeighbours,
    ) -> None:
        if not len(rows):
            return
        sq_dists = squared_distances(queries[rows], self.entries[node.splits])
        nearest = sq_dists.argmin(axis=1)
        entries = node.splits[nearest]
        errors = sq_dists[np.arange(len(rows)), nearest]
        is_better = (errors < best.errors[rows]) | (errors == best.errors[rows]) & (
            entries < best.entries[rows]
        )
        best.entries[rows[is_better]], best.errors[rows[is_better]] = (
            entries[is_better],
            errors[is_better],
        )
        best.comparisons[rows] += len(node.splits)
        if not node.children:
            return

        # Triangle inequality: a query's distance to a subtree is at least its largest gap to any split point's range.
        lower, upper = _sqrt_bounds(np.ascontiguousarray(sq_dists.T))
        min_dists = [
            np.maximum(lower - highs[:, None], lows[:, None] - upper).max(
                axis=0, initial=0
            )
            for lows, highs in zip(node.lows, node.highs)
        ]
        # Visit the subtree of each query's nearest split point first, since it tightens the pruning bound most.
        for is_nearest_pass in (True, False):
            for owner, child, min_dist in zip(node.owners, node.children, min_dists):
                should_visit = ((nearest == owner) == is_nearest_pass) & (
                    min_dist * min_dist <= best.errors[rows]
                )
                self._visit(child, queries, rows[should_visit], best)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the exact pairwise squared Euclidean distances between the integer rows of ``left`` and ``right``."""
    return (
        np.einsum("ij,ij->i", left, left)[:, None]
        - 2 * (left @ right.T)
        + np.einsum("ij,ij->i", right, right)
    )


def _sqrt_bounds(squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the floor and ceiling of each square root, correcting floating-point error with integer arithmetic."""
    roots = np.sqrt(squares).astype(np.int64)
    roots -= roots * roots > squares
    return roots, roots + (roots * roots < squares)
