"""Exact, batched nearest-neighbour search with a geometric near-neighbour access tree (GNAT, Brin 1995).

Each node picks a few well-separated entries as split points and assigns every other entry to the child of its nearest
split point. For each split point and child, the node stores the range of distances between them. By the triangle
inequality, a query's distance to one split point then bounds its distance to every child.

Distances are floating-point square roots, so bounds are rounded outwards, and a child is pruned only if it is strictly
farther than the current best entry. This preserves ties. The remaining entries are compared by their exact integer
squared distances.
"""

from dataclasses import dataclass

import numpy as np

DEGREE = 4
# Well above the relative error of converting an integer to float, taking its square root and subtracting two roots.
_RELATIVE_TOLERANCE = 2.0**-48


def _squared_distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    differences = points - point
    return np.einsum("ij,ij->i", differences, differences)


def _sqrt_lower_bound(sq_distances: np.ndarray) -> np.ndarray:
    return np.sqrt(sq_distances) * (1 - _RELATIVE_TOLERANCE)


def _sqrt_upper_bound(sq_distances: np.ndarray) -> np.ndarray:
    return np.sqrt(sq_distances) * (1 + _RELATIVE_TOLERANCE)


@dataclass(frozen=True)
class _Node:
    """A tree node with its split points, children and distance ranges.

    ``nearest[i, j]`` and ``farthest[i, j]`` bound the distance from split point ``i`` to split point ``j`` and to
    every entry in child ``j``.
    """

    splits: np.ndarray
    children: list["_Node | None"]
    nearest: np.ndarray
    farthest: np.ndarray


@dataclass
class NearestNeighbourResult:
    """The nearest entry's index and squared distance for each query, and the total number of distances computed."""

    entries: np.ndarray
    squares: np.ndarray
    n_measured: int = 0

    def offer(
        self, entry: int, query_indices: np.ndarray, sq_distances: np.ndarray
    ) -> None:
        best_sq_distances = self.squares[query_indices]
        is_better = (sq_distances < best_sq_distances) | (
            sq_distances == best_sq_distances
        ) & (entry < self.entries[query_indices])
        (
            self.entries[query_indices[is_better]],
            self.squares[query_indices[is_better]],
        ) = (entry, sq_distances[is_better])
        self.n_measured += len(query_indices)


class Gnat:
    """A GNAT index over the rows of a non-empty integer matrix. Squared distances must fit in 63 bits."""

    def __init__(self, entries: np.ndarray, degree: int = DEGREE):
        self._entries, self._degree = entries, degree
        # Deduplicate entries: only the first copy can be returned, and the rest would degenerate the tree into a chain.
        self._root = self._build(
            np.sort(np.unique(entries, axis=0, return_index=True)[1])
        )

    def _build(self, entry_indices: np.ndarray) -> _Node | None:
        if not len(entry_indices):
            return None
        points, splits = self._entries[entry_indices], [0]
        sq_distances = [_squared_distances(points, points[0])]
        while len(splits) < min(self._degree, len(entry_indices)):
            splits.append(np.min(sq_distances, axis=0).argmax())
            sq_distances.append(_squared_distances(points, points[splits[-1]]))
        sq_distances = np.array(sq_distances)
        child_masks = [
            sq_distances.argmin(axis=0) == child for child in range(len(splits))
        ]
        return _Node(
            splits=entry_indices[splits],
            children=[
                self._build(entry_indices[mask & (sq_distances[child] > 0)])
                for child, mask in enumerate(child_masks)
            ],
            nearest=_sqrt_lower_bound(
                np.stack(
                    [sq_distances[:, mask].min(axis=1) for mask in child_masks], axis=1
                )
            ),
            farthest=_sqrt_upper_bound(
                np.stack(
                    [sq_distances[:, mask].max(axis=1) for mask in child_masks], axis=1
                )
            ),
        )

    def _search(
        self,
        node: _Node,
        points: np.ndarray,
        query_indices: np.ndarray,
        result: NearestNeighbourResult,
    ) -> None:
        """Search the subtree at ``node`` for the given queries, pruning by distance bounds and updating ``result``."""
        lower_bounds = np.zeros((len(query_indices), len(node.splits)))

        def get_active_queries(child_index: int) -> np.ndarray:
            return np.flatnonzero(
                lower_bounds[:, child_index]
                <= _sqrt_upper_bound(result.squares[query_indices])
            )

        for split, entry in enumerate(node.splits):
            active = get_active_queries(split)
            sq_distances = _squared_distances(
                points[query_indices[active]], self._entries[entry]
            )
            result.offer(entry, query_indices[active], sq_distances)
            outer_gap = _sqrt_lower_bound(sq_distances)[:, None] - node.farthest[split]
            inner_gap = node.nearest[split] - _sqrt_upper_bound(sq_distances)[:, None]
            lower_bounds[active] = np.maximum(
                lower_bounds[active], np.maximum(outer_gap, inner_gap)
            )
        for child_index, child in enumerate(node.children):
            if child is not None and len(active := get_active_queries(child_index)):
                self._search(child, points, query_indices[active], result)

    def nearest(self, points: np.ndarray) -> NearestNeighbourResult:
        """Find the nearest entry for each row of ``points``, breaking ties by lowest index."""
        result = NearestNeighbourResult(
            np.full(len(points), len(self._entries)),
            np.full(len(points), np.iinfo(np.int64).max),
        )
        self._search(self._root, points, np.arange(len(points)), result)
        return result
