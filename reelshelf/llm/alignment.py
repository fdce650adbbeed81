"""Local alignment: find the spans of one shingle sequence that are similar to a span of another.

A span starts and ends on shingles shared by both sequences. For spans of lengths ``a`` and ``b`` with ``n`` shared
shingles, the Jaccard similarity ``n / (a + b - n)`` is at least ``t`` when ``(1 + t) n - t (a + b)`` is non-negative.
That expression is a difference of two prefix scores, so all spans can be evaluated in one vectorised pass.
"""

from collections.abc import Iterator

import numpy as np

from reelshelf.llm.arrays import find

_EPSILON = 1e-6


def find_first_matches(
    query: np.ndarray, reference: np.ndarray, shift_limit: float
) -> np.ndarray:
    """Return each ``query`` value's first index in ``reference``, or -1 if absent or ``shift_limit`` or more ahead."""
    values, first_indices = np.unique(reference, return_index=True)
    found, value_indices = find(values, query)
    matches = np.full(len(query), -1)
    matches[found] = first_indices[value_indices]
    return np.where(matches < np.arange(len(query)) + shift_limit, matches, -1)


def find_nearest_matches(
    query: np.ndarray, reference: np.ndarray, shift: int, shift_limit: float
) -> np.ndarray:
    """Match like ``find_first_matches``, but pick the occurrence nearest to the query position plus ``shift``."""
    values, codes = np.unique(reference, return_inverse=True)
    keys = np.concatenate(
        [[-1 << 40], np.sort(codes << 34 | np.arange(len(reference))), [1 << 62]]
    )
    found, query_codes = find(values, query)
    expected = (query_codes << 34) + np.flatnonzero(found) + shift
    right = np.searchsorted(keys, expected)
    matches = np.full(len(query), -1)
    matches[found] = keys[
        right - (expected - keys[right - 1] <= keys[right] - expected)
    ] - (query_codes << 34)
    return np.where(matches < np.arange(len(query)) + shift_limit, matches, -1)


def group_by_diagonal(matches: np.ndarray, max_gap: float) -> list[np.ndarray]:
    """Group matched positions by alignment diagonal, splitting where diagonals are more than ``max_gap`` apart."""
    positions = np.flatnonzero(matches >= 0)
    shifts = matches[positions] - positions
    order = np.argsort(shifts, kind="stable")
    return [
        np.sort(group)
        for group in np.split(
            positions[order], np.flatnonzero(np.diff(shifts[order]) > max_gap) + 1
        )
    ]


def _find_last_at_least(scores: np.ndarray, min_scores: np.ndarray) -> np.ndarray:
    """For each value in ``min_scores``, return the last index whose score is at least that value."""
    return (
        len(scores)
        - 1
        - np.searchsorted(np.maximum.accumulate(scores[::-1]), min_scores - _EPSILON)
    )


def find_dense_spans(
    positions: np.ndarray, min_length: int, min_density: float
) -> tuple[np.ndarray, np.ndarray]:
    """Find the longest span from each sorted position to another that meets ``min_density`` and ``min_length``."""
    scores = np.arange(len(positions)) - min_density * positions
    ends = positions[_find_last_at_least(scores, scores + min_density - 1)] + 1
    is_long_enough = ends - positions >= min_length
    return positions[is_long_enough], ends[is_long_enough]


def is_in_spans(
    positions: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of the positions that fall within any of the half-open spans."""
    return np.searchsorted(np.sort(starts), positions, "right") > np.searchsorted(
        np.sort(ends), positions, "right"
    )


def find_similar_spans(
    query: np.ndarray,
    reference: np.ndarray,
    matches: np.ndarray,
    min_length: int,
    threshold: float,
) -> Iterator[tuple]:
    """Yield ``(start, end, ref_start, ref_end, similarity)`` for a small set of spans covering all similar spans.

    The prefix scores count duplicate shingles as distinct, so each span is verified with exact Jaccard similarity.
    """
    positions = np.flatnonzero(matches >= 0)
    if not len(positions) or positions[-1] + 1 - positions[0] < min_length:
        return
    ref_positions = matches[positions]

    def score_span(first: int, last: int) -> tuple:
        start, end = positions[first], positions[last] + 1
        ref_start = ref_positions[first : last + 1].min()
        ref_end = ref_positions[first : last + 1].max() + 1
        a = set(query[start:end].tolist())
        b = set(reference[ref_start:ref_end].tolist())
        n_shared = len(a & b)
        return start, end, ref_start, ref_end, n_shared / (len(a) + len(b) - n_shared)

    if (full_span := score_span(0, len(positions) - 1))[-1] >= threshold:
        yield full_span
        return
    ref_distances = np.cumsum(np.abs(np.diff(ref_positions, prepend=ref_positions[0])))
    scores = (1 + threshold) * np.arange(len(positions)) - threshold * (
        positions + ref_distances
    )
    last_indices = _find_last_at_least(scores, scores + threshold - 1)
    first_indices = np.flatnonzero(
        positions[last_indices] + 1 - positions >= min_length
    )
    first_indices = first_indices[
        np.diff(np.maximum.accumulate(last_indices[first_indices]), prepend=-1) > 0
    ].tolist()
    last_covered = -1
    for first, next_first in zip(first_indices, [*first_indices[1:], len(positions)]):
        if (
            next_first > last_covered
            and (span := score_span(first, last_indices[first]))[-1] >= threshold
        ):
            last_covered = last_indices[first]
            yield span


class ContextWindows:
    """Windows of ``2 * width - 1`` shingles centred on the same shingle, indexed to find a near-duplicate's source."""

    def __init__(self, rows: np.ndarray, threshold: float):
        self._rows = rows
        self._threshold = threshold
        self._width = rows.shape[1] // 2 + 1
        values, self._codes = np.unique(rows, return_inverse=True)
        # Index each value's position in each row. For duplicates, keep the occurrence nearest to the centre.
        outermost_first = np.argsort(
            -np.abs(np.arange(rows.shape[1]) - rows.shape[1] // 2)
        )
        self._places = np.full(
            (len(values), len(rows)), -1, np.min_scalar_type(-rows.shape[1])
        )
        self._places[self._codes[:, outermost_first], np.arange(len(rows))[:, None]] = (
            outermost_first
        )

    def best_source(
        self, row: int, candidates: np.ndarray, shift_limits: np.ndarray
    ) -> int | None:
        """Return the candidate with the best span through the centre. See ``find_first_matches`` for shift limits."""
        columns = np.arange(self._rows.shape[1])[:, None]
        centre = self._width - 1
        threshold = self._threshold
        matches = self._places[self._codes[row]][:, candidates]
        matches[matches >= columns + shift_limits] = -1
        eligible = np.flatnonzero(
            (matches >= 0).sum(axis=0) >= threshold * self._width - _EPSILON
        )
        if not len(eligible):
            return None
        candidates = candidates[eligible]
        matches = matches[:, eligible].astype(int)
        scores = (1 + threshold) * np.cumsum(matches >= 0, axis=0) - threshold * (
            columns + matches
        )
        best_end_scores = np.maximum.accumulate(
            np.where(matches >= 0, scores, -np.inf)[centre:][::-1]
        )[::-1]
        gains = (
            best_end_scores - np.where(matches >= 0, scores, np.inf)[: self._width]
        ).max(axis=0)
        for index in np.argsort(-gains, kind="stable")[
            : np.count_nonzero(gains >= threshold - 1 - _EPSILON)
        ]:
            alignment = (
                self._rows[row],
                self._rows[candidates[index]],
                matches[:, index],
            )
            if any(
                start <= centre < end
                for start, end, *_ in find_similar_spans(
                    *alignment, self._width, threshold
                )
            ):
                return candidates[index]
        return None
