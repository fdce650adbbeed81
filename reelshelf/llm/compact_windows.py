"""Compact windows: an index of the min-hashes of a text's long subsequences, with far fewer entries than tokens.

In the Cartesian tree of a text's token hashes, each node holds the minimum hash of the range its subtree spans. All
subsequences that lie within that range and contain the node therefore share its min-hash, so one node represents
them all (Feng and Deng 2021; Peng, Wang and Deng 2023). For ``n`` tokens, about ``2 n / width`` nodes span
at least ``width`` tokens.
"""

import numpy as np

from reelshelf.llm.arrays import interleave, merge_spans, concat_ranges

# Break hash ties by position times this odd constant, which keeps the tree shallow for repetitive text.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HASH_MULTIPLIER_INVERSE = np.uint32(pow(int(_HASH_MULTIPLIER), -1, 1 << 32))


def build_compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return ``text_idx, low, centre, high`` for each node whose range ``[low, high)`` has at least ``width`` tokens.

    Hashes are compared by their upper 32 bits. The trees of all texts are built together, one level at a time.
    """
    tiebreakers = (
        concat_ranges(0, np.diff(offsets)).astype(np.uint32) * _HASH_MULTIPLIER
    )
    sort_keys = np.append(hashes >> 32 << 32 | tiebreakers, np.uint64(0))
    text_idx = np.arange(len(offsets) - 1)
    low = offsets[:-1]
    high = offsets[1:]
    levels = []
    while not levels or len(text_idx):
        is_wide_enough = high - low >= width
        text_idx = text_idx[is_wide_enough]
        low = low[is_wide_enough]
        high = high[is_wide_enough]
        min_keys = np.minimum.reduceat(sort_keys, interleave(low, high))[::2]
        centre = (
            offsets[text_idx] + min_keys.astype(np.uint32) * _HASH_MULTIPLIER_INVERSE
        )
        levels.append((text_idx, low, centre, high))
        text_idx = np.repeat(text_idx, 2)
        low = interleave(low, centre + 1)
        high = interleave(centre, high)
    return tuple(map(np.concatenate, zip(*levels)))


def find_overlap_spans(
    starts: np.ndarray, ends: np.ndarray, min_count: int, margin: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the spans covered by at least ``min_count`` half-open intervals, padded by ``margin`` and merged."""
    starts = np.sort(starts)[min_count - 1 :]
    ends = np.sort(ends)[: len(starts)]
    starts, padded_ends = merge_spans(
        starts[starts < ends] - margin, ends[starts < ends] + margin + 1
    )
    return starts, padded_ends - 1
