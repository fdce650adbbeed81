"""A log-frequency Bloom filter that stores approximate counts in a few bits each (Talbot and Osborne 2007).

Each count is quantised to its *magnitude*, or bit length. A key is inserted once for every magnitude up to its own,
and a lookup probes successive magnitudes until one fails. Lookups therefore never underestimate the magnitude, and
the probability of overestimating it by ``d`` decays exponentially in ``d``. For memory locality, all bits of a probe
are in one 64-bit word, and a key's probes use adjacent words.

The filter is range-partitioned by key into slices, which are stored as a table. The slices can be concatenated and
broadcast, or co-partitioned with the lookup keys. Both strategies return the same results.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelshelf.llm import packed
from reelshelf.llm.arrays import (
    Batches,
    split_batches,
    splitmix64,
    lengths_to_offsets,
    is_run_start,
    scale,
)
from reelshelf.sources.workspace import PersistFn, materialize

MAGNITUDE_EXPR = "length(bin(count))"

# These settings give a false positive rate of about 1 in 250 probes.
BYTES_PER_ENTRY = 2
SLICE_BYTES = 8 << 20
_BITS_PER_PROBE = 6
_MAX_MAGNITUDE = 64
_ENTRY_DTYPE = np.dtype([("key", "u8"), ("magnitude", "u1")])


def counts_to_magnitudes(counts: np.ndarray) -> np.ndarray:
    """Return the bit length of each count."""
    return np.frexp(counts)[1]


def magnitudes_to_counts(magnitudes: np.ndarray) -> np.ndarray:
    """Return the midpoint of each magnitude's count range, or 0 for magnitude 0."""
    return np.append(0, 1.5 * 2.0 ** np.arange(_MAX_MAGNITUDE) - 0.5)[magnitudes]


def _first_probe_indices(keys: np.ndarray, n_words: np.ndarray | int) -> np.ndarray:
    """Return the word index of each key's first probe within a slice of ``n_words`` words."""
    return (keys * np.uint64(0x9E3779B97F4A7C15) >> 32).view(np.int64) * (
        n_words - _MAX_MAGNITUDE
    ) >> 32


def _probe_masks(keys: np.ndarray, magnitude: int) -> np.ndarray:
    hashes = splitmix64(keys + np.uint64(magnitude))
    masks = np.zeros(len(keys), np.uint64)
    for _ in range(_BITS_PER_PROBE):
        masks |= np.uint64(1) << (hashes & 63)
        hashes >>= 6
    return masks


@dataclass(frozen=True)
class LogFrequencyFilter:
    """An in-memory filter of count magnitudes for 64-bit keys whose magnitude is at least ``lowest``.

    Slice ``i`` is ``words[offsets[i]:offsets[i + 1]]``. Empty or unloaded slices contain no keys.
    """

    words: np.ndarray
    offsets: np.ndarray
    lowest: int

    def magnitudes(
        self, keys: np.ndarray, upper_bounds: np.ndarray | None = None
    ) -> np.ndarray:
        """Look up each key's magnitude, or 0 if absent. Known ``upper_bounds`` reduce probes and false positives."""
        upper_bounds = (
            np.full(len(keys), _MAX_MAGNITUDE, np.uint8)
            if upper_bounds is None
            else upper_bounds
        )
        slice_ids = scale(keys, len(self.offsets) - 1)
        slice_sizes = self.offsets[slice_ids + 1] - self.offsets[slice_ids]
        base_indices = self.offsets[slice_ids] + _first_probe_indices(keys, slice_sizes)
        result = np.zeros(len(keys), np.uint8)
        active = np.flatnonzero(slice_sizes)
        for magnitude in count(self.lowest):
            active = active[upper_bounds[active] >= magnitude]
            if not len(active):
                return result
            masks = _probe_masks(keys[active], magnitude)
            active = active[
                self.words[base_indices[active] + (magnitude - self.lowest)] & masks
                == masks
            ]
            result[active] = magnitude


@dataclass(frozen=True)
class StoredFilter:
    """A distributed filter stored as a ``table`` with one ``slice, words`` row per non-empty slice."""

    table: DataFrame
    n_slices: int
    lowest: int

    @classmethod
    def build(
        cls,
        counts_df: DataFrame,
        min_magnitude: int,
        n_entries: int,
        keep: PersistFn = materialize,
    ) -> "StoredFilter":
        """Build a filter from persisted ``key, count`` rows totalling ``n_entries`` insertions, one slice per task."""
        n_slices = n_entries * BYTES_PER_ENTRY // SLICE_BYTES + 1
        bytes_per_entry = BYTES_PER_ENTRY

        def to_entries(block: pa.RecordBatch) -> np.ndarray:
            keys = block["key"].to_numpy()
            counts = block["count"].to_numpy()
            return packed.records(
                _ENTRY_DTYPE, key=keys, magnitude=counts_to_magnitudes(counts)
            )

        def build_slice(shard: np.ndarray) -> dict:
            slice_id = scale(shard["key"][:1], n_slices)
            n_insertions = (shard["magnitude"].astype(int) - min_magnitude + 1).sum()
            words = np.zeros(
                math.ceil(n_insertions * bytes_per_entry / 8) + _MAX_MAGNITUDE,
                np.uint64,
            )
            for magnitude in range(min_magnitude, int(shard["magnitude"].max()) + 1):
                shard = shard[shard["magnitude"] >= magnitude]
                word_indices = _first_probe_indices(shard["key"], len(words)) + (
                    magnitude - min_magnitude
                )
                np.bitwise_or.at(
                    words, word_indices, _probe_masks(shard["key"], magnitude)
                )
            return {"slice": slice_id, "words": [words.tobytes()]}

        def assign_slices(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return entries, scale(entries["key"], n_slices)

        frequent_df = counts_df.filter(f"count >= {1 << min_magnitude - 1}")
        slices_df = packed.shuffle_records(
            frequent_df,
            to_entries,
            assign_slices,
            build_slice,
            _ENTRY_DTYPE,
            n_slices,
            "slice long, words binary",
        )
        return cls(keep(slices_df), n_slices, min_magnitude)

    def answer(self, questions: DataFrame) -> DataFrame:
        """Look up ``block, slice, keys`` requests in their slice's partition, returning a ``magnitudes`` byte per key."""
        n_slices = self.n_slices
        min_magnitude = self.lowest

        def probe_partition(batches: Batches) -> Batches:
            slice_filter = build_filter_from_slices([], n_slices, min_magnitude)
            for batch in split_batches(batches):
                results = []
                for block, slice_id, data in zip(
                    batch["block"],
                    batch["slice"].to_pylist(),
                    batch["keys"].to_pylist(),
                ):
                    if block.is_valid:
                        keys = (
                            np.frombuffer(data, np.uint8)
                            .reshape(8, -1)
                            .T.ravel()
                            .view(np.uint64)
                        )
                        results.append(slice_filter.magnitudes(keys).tobytes())
                    else:
                        slice_filter = build_filter_from_slices(
                            [(slice_id, data)], n_slices, min_magnitude
                        )
                requests = batch.select(["block", "slice"]).drop_null()
                yield requests.append_column(
                    "magnitudes", pa.array(results, pa.binary())
                )

        # A slice's data row has a null block, so it sorts just before the lookup requests for that slice.
        slices_df = self.table.selectExpr(
            "bigint(NULL) AS block", "slice", "words AS keys"
        )
        partitioned_df = slices_df.unionByName(questions).repartitionById(
            n_slices, col("slice").cast("int")
        )
        sorted_df = partitioned_df.sortWithinPartitions("slice", "block")
        return sorted_df.mapInArrow(
            probe_partition, "block long, slice long, magnitudes binary"
        )

    def load(self) -> LogFrequencyFilter:
        """Collect the entire filter to the driver. It must fit in driver memory."""
        return build_filter_from_slices(
            self.table.toLocalIterator(), self.n_slices, self.lowest
        )


def build_filter_from_slices(
    slices: Iterable[tuple[int, bytes]], n_slices: int, min_magnitude: int
) -> LogFrequencyFilter:
    """Build an in-memory filter containing only the given ``slice, words`` rows of a stored filter."""
    parts = [np.zeros(0, np.uint64)] * n_slices
    for slice_id, words in slices:
        parts[slice_id] = np.frombuffer(words, np.uint64)
    return LogFrequencyFilter(
        np.concatenate(parts),
        lengths_to_offsets(np.array([len(part) for part in parts])),
        min_magnitude,
    )


def build_lookup_requests(keys: np.ndarray, n_slices: int) -> list[dict]:
    """Group sorted keys into ``slice, keys`` rows for ``StoredFilter.answer``, transposing bytes to aid compression."""
    slice_ids = scale(keys, n_slices)
    run_starts = np.flatnonzero(is_run_start(slice_ids))
    parts = np.split(keys.view(np.uint8).reshape(-1, 8), run_starts[1:])
    return [
        {"slice": slice_id, "keys": part.T.tobytes()}
        for slice_id, part in zip(slice_ids[run_starts].tolist(), parts)
    ]
