"""Levenshtein distance and similarity for strings of arbitrary length."""

from collections import deque
from collections.abc import Iterable
from os.path import commonprefix

import numpy as np

# Relative positions in a string at which to try anchors, in order of preference.
_ANCHOR_FRACTIONS = (1 / 2, 1 / 4, 3 / 4, 3 / 8, 5 / 8, 0, 1)
_MIN_SPLIT_LENGTH = 12
# Bands advance STRIP_COLUMNS columns at a time, or fewer if the strip would exceed _STRIP_CELLS cells.
STRIP_COLUMNS, _STRIP_CELLS = 256, 1 << 24


def edit_distance(a: str, b: str) -> int:
    """Return the minimum number of insertions, deletions and substitutions that turn ``a`` into ``b``.

    Uses the bit-parallel algorithm of Myers (1999). Each column of the dynamic programming (DP) matrix is stored as
    two bit vectors, ``vp`` and ``vn``, which mark its positive and negative vertical deltas.
    """
    for _ in ("start", "end"):
        prefix_length = len(commonprefix([a, b]))
        a = a[prefix_length:][::-1]
        b = b[prefix_length:][::-1]
    char_masks: dict[str, int] = {}
    for i, char in enumerate(a):
        char_masks[char] = char_masks.get(char, 0) | 1 << i
    column_mask = (1 << len(a)) - 1
    vp, vn = column_mask, 0
    for char in b:
        matches = char_masks.get(char, 0) | vn
        d0 = ((matches & vp) + vp ^ vp) | matches
        hp = (vn | ~(d0 | vp)) << 1 | 1
        hn = (vp & d0) << 1
        vp = (hn | ~(d0 | hp)) & column_mask
        vn = hp & d0 & column_mask
    return len(b) + vp.bit_count() - vn.bit_count()


class _DiagonalBand:
    """Current column of the DP matrix, limited to the diagonals reachable in ``max_distance`` edits (Ukkonen 1985).

    Distances never decrease along a diagonal, so a pair is rejected as soon as the ``distance`` on the diagonal ending
    in the last cell exceeds the limit. Otherwise it is decided at that cell.
    """

    def __init__(self, a: str, b: str, max_distance: int):
        length_diff = len(a) - len(b)
        n_above = (max_distance - length_diff) // 2
        n_below = (max_distance + length_diff) // 2
        self.allowed = max_distance
        self.distance = abs(length_diff)
        self.last_diagonal = n_above + length_diff
        # A guard bit stops carries from overflowing into the next band.
        n_bytes = (n_above + n_below + 9) // 8
        band_mask = (2 << n_above + n_below) - 1
        above_mask = (1 << n_above) - 1
        self.bits = [
            bits.to_bytes(n_bytes, "little")
            for bits in (band_mask, band_mask ^ above_mask, above_mask)
        ]
        codes = np.frombuffer((a + b).encode("utf-32-le"), np.uint32) + 1
        codes = codes.astype(np.min_scalar_type(codes.max(initial=0)))
        padded = np.zeros(len(b) + 8 * n_bytes, codes.dtype)
        padded[n_above : n_above + len(a)] = codes[: len(a)]
        self.rows = np.ndarray(
            (len(b), 8 * n_bytes), padded.dtype, padded, strides=2 * padded.strides
        )
        self.columns = codes[len(a) :, None]


def _advance_bands(bands: list[_DiagonalBand], start: int, n_columns: int) -> None:
    """Advance all bands by ``n_columns``, packed into a single integer with one bit per cell (Hyyrö 2003)."""
    offsets = np.cumsum([0, *(len(band.bits[0]) for band in bands)]).tolist()
    match_masks = np.zeros((n_columns, offsets[-1]), np.uint8)
    for band, low, high in zip(bands, offsets, offsets[1:]):
        strip = (
            band.rows[start : start + n_columns]
            == band.columns[start : start + n_columns]
        )
        match_masks[: len(strip), low:high] = np.packbits(
            strip, bitorder="little"
        ).reshape(len(strip), -1)

    band_mask, vp, vn = (
        int.from_bytes(b"".join(bits), "little")
        for bits in zip(*(band.bits for band in bands))
    )
    d0_columns = []
    for column in match_masks:
        matches = int.from_bytes(column.tobytes(), "little") | vn
        d0 = (((matches & vp) + vp ^ vp) | matches) & band_mask
        hp = vn | band_mask ^ (d0 | vp)
        d0_shifted = d0 >> 1 & band_mask
        vp, vn = vp & d0 | band_mask ^ (d0_shifted | hp), d0_shifted & hp
        d0_columns.append(d0.to_bytes(offsets[-1], "little"))

    d0_matrix = np.frombuffer(b"".join(d0_columns), np.uint8).reshape(match_masks.shape)
    state = [bits.to_bytes(offsets[-1], "little") for bits in (band_mask, vp, vn)]
    for band, low, high in zip(bands, offsets, offsets[1:]):
        diagonal = d0_matrix[: len(band.columns) - start, low + band.last_diagonal // 8]
        band.distance += len(diagonal) - np.count_nonzero(
            diagonal & 1 << band.last_diagonal % 8
        )
        band.bits = [bits[low:high] for bits in state]


def are_within_distance(pairs: Iterable[tuple[str, str, int]]) -> list[bool]:
    """Return whether the edit distance of each ``(a, b, max_distance)`` is at most ``max_distance``.

    ``max_distance`` must be at least the difference in length between the two strings.
    """
    bands = active = [_DiagonalBand(*pair) for pair in pairs]
    start = 0
    while active := [
        band
        for band in active
        if band.distance <= band.allowed and start < len(band.columns)
    ]:
        n_columns = min(
            STRIP_COLUMNS,
            1 + _STRIP_CELLS // sum(band.rows.shape[1] for band in active),
        )
        n_columns = min(n_columns, max(len(band.columns) for band in active) - start)
        _advance_bands(active, start, n_columns)
        start += n_columns
    return [band.distance <= band.allowed for band in bands]


def _split_at_anchor(a: str, b: str) -> list[tuple[str, str]]:
    """Return the segment pairs before and after a common substring (the anchor), or ``[]`` if none is found.

    The anchor length grows with the input to make chance matches rare. If the anchor occurs more than once, the
    occurrence closest to the expected position is used.
    """
    width = 2 * len(a).bit_length()
    for fraction in _ANCHOR_FRACTIONS if len(a) >= _MIN_SPLIT_LENGTH else ():
        pos_a = int((len(a) - width) * fraction)
        anchor = a[pos_a : pos_a + width]
        expected_pos = pos_a * len(b) // len(a)
        prev_pos = b.rfind(anchor, 0, expected_pos + width)
        next_pos = b.find(anchor, expected_pos)
        pos_b = (
            next_pos
            if prev_pos < 0 or 0 <= next_pos < 2 * expected_pos - prev_pos
            else prev_pos
        )
        if pos_b >= 0:
            return [(a[:pos_a], b[:pos_b]), (a[pos_a + width :], b[pos_b + width :])]
    return []


def _has_anchored_alignment(a: str, b: str, max_distance: int) -> bool:
    """Return whether an anchor-based alignment costs at most ``max_distance``. A fast path for near-duplicates.

    A segment pair counts as fully replaced until it is split, so the cost is an upper bound and the search can stop
    as soon as it is within the limit.
    """
    pending = deque([(a, b)])
    cost = max(len(a), len(b))
    while pending and cost > max_distance:
        a, b = pending.popleft()
        if segments := _split_at_anchor(a, b):
            cost -= max(len(a), len(b))
        for segment_a, segment_b in segments:
            if segment_a != segment_b:
                pending.append((segment_a, segment_b))
                cost += max(len(segment_a), len(segment_b))
    return cost <= max_distance


def are_similar(pairs: Iterable[tuple[str, str]], threshold: float) -> list[bool]:
    """Return whether each pair's similarity, ``1 - distance / max(len(a), len(b))``, is at least ``threshold``."""
    results, unresolved = [], {}
    for i, (a, b) in enumerate(pairs):
        max_distance = int((1 - threshold) * max(len(a), len(b)) + 1e-9)
        passes_length_filter = abs(len(a) - len(b)) <= max_distance
        results.append(
            passes_length_filter and _has_anchored_alignment(a, b, max_distance)
        )
        if passes_length_filter and not results[-1]:
            unresolved[i] = a, b, max_distance
    for i, result in zip(unresolved, are_within_distance(unresolved.values())):
        results[i] = result
    return results


def is_similar(a: str, b: str, threshold: float) -> bool:
    """Apply ``are_similar`` to a single pair."""
    return are_similar([(a, b)], threshold)[0]
