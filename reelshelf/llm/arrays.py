"""NumPy and Arrow idioms that the tasks share.

Rows of different lengths are kept as one flat array and ``offsets``: row ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Small enough for a block's working arrays to stay in the processor's cache.
BLOCK_BYTES = 1 << 20
_ROW_BYTES, _ITEM_BYTES = 128, 8
_TEXT_TYPES = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into unsigned 64-bit hashes, one to one (the SplitMix64 generator's step)."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    mixed ^= mixed >> 31
    return mixed


def scale(hashes: np.ndarray, n: int) -> np.ndarray:
    """Map 64-bit hashes evenly to ``range(n)``, by their highest bits."""
    return ((hashes.view(np.uint64) >> 32) * np.uint64(n) >> 32).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of rows of these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each row; 0 for an empty one."""
    sums = np.zeros(len(offsets) - 1, dtype)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return sums


def interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    """``even[0], odd[0], even[1], odd[1], ...``."""
    return np.stack([even, odd], axis=1).ravel()


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def find(ordered: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each wanted value is among the ``ordered`` ones, and for those that are, where it first stands."""
    at = np.searchsorted(ordered, wanted)
    found = at < len(ordered)
    found[found] = ordered[at[found]] == wanted[found]
    return found, at[found]


def is_duplicate_in_row(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each 64-bit hash occurs more than once in its row."""
    keys = (
        hashes
        + splitmix64(np.arange(len(offsets) - 1))[offsets_to_row_indices(offsets)]
    )
    ordered = np.sort(keys)
    return pc.is_in(keys, pa.array(ordered[~is_run_start(ordered)])).to_numpy(
        zero_copy_only=False
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unite the half-open spans that overlap, in order. Spans that only touch stay apart."""
    starts, ends = np.sort(starts), np.sort(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] >= ends[:-1]
    return starts[opens], ends[np.roll(opens, -1)]


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and their offsets. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of each row, as a binary column."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The rows as an array column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Columns of equal length as one struct column."""
    return pa.record_batch(fields).to_struct_array()


def pack_matrix(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix of 64-bit words, as a binary column."""
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def unpack_matrix(column: pa.Array) -> np.ndarray:
    """The reverse of ``pack_matrix``, for a column that has rows."""
    return flatten_to_bytes(column)[0].copy().view(np.uint64).reshape(len(column), -1)


def split_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int = BLOCK_BYTES
) -> Batches:
    """Cut batches between rows into blocks of about ``n_bytes`` of texts and lists. No block is empty."""
    for batch in batches:
        sizes = np.full(batch.num_rows, _ROW_BYTES)
        for column in batch.columns:
            if column.type in _TEXT_TYPES:
                sizes += pc.binary_length(column).fill_null(0).to_numpy()
            elif pa.types.is_list(column.type):
                sizes += _ITEM_BYTES * pc.list_value_length(column).fill_null(
                    0
                ).to_numpy().astype(np.int64)
        total = max(sizes.sum(), 1)
        cuts = np.flatnonzero(
            is_run_start(
                lengths_to_offsets(sizes)[:-1] * max(round(total / n_bytes), 1) // total
            )
        )
        for start, end in pairwise([*cuts, batch.num_rows]):
            yield batch.slice(start, end - start)
        # Arrow would keep what the blocks needed, where NumPy cannot use it, for as long as the worker lives.
        pa.default_memory_pool().release_unused()


def rebatch_by_group(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Batches:
    """Blocks of a partition that is sorted by ``keys``, cut so that each group lies within one."""
    held = []
    for block in split_batches(batches):
        last = np.flatnonzero(is_run_start(*(block[key].to_numpy() for key in keys)))[
            -1
        ]
        if last:
            yield pa.concat_batches([*held, block.slice(0, last)])
            held = []
        held.append(block.slice(last))
    if held:
        yield pa.concat_batches(held)
