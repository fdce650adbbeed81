"""NumPy kernels that run inside Spark tasks, on one Arrow batch, block or partition at a time.

This module is pickled by value with the tasks, so executors need NumPy and PyArrow but not this package.
"""

import sys
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

# Multiply a block this many terms at a time, to bound the size of its dense matrix for long texts.
_TERMS_PER_BLOCK = 4_096

# Cosines are ranked at nine decimals, so values within this tolerance may still tie.
TIE_TOLERANCE = 2e-9

# A signature (the ``outline`` column) holds one L2 norm per bin, quantized to 0..255. Dot products are exact in 32 bits.
_N_BINS, _N_STEPS = 128, 255
# Signatures are multiplied in chunks of ``_SLAB_OUTLINES``. For tiles of up to ``_FEW_OUTLINES``, pairwise is faster.
_SLAB_OUTLINES, _FEW_OUTLINES = 64, 24

_TITLES_PER_BATCH = 1_000


def _entries(
    vectors: pa.RecordBatch, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, term index and weight (COO format) of each entry whose term is in ``terms``."""
    term_indices = (
        pc.index_in(vectors["terms"].flatten(), terms).fill_null(-1).to_numpy()
    )
    is_known = term_indices >= 0
    rows = vectors["terms"].value_parent_indices().to_numpy()
    return (
        rows[is_known],
        term_indices[is_known],
        vectors["weights"].flatten().to_numpy()[is_known],
    )


def find_candidate_files(files: list[list], terms: Iterable[str]) -> set[int]:
    """Return the indices of the ``files`` that may contain any of the terms.

    Each file is given as its first term, name and optional shard. Files must be sorted within each shard.
    """
    terms, file_indices = sorted(terms), set()
    for _, shard in groupby(range(len(files)), lambda index: files[index][2:]):
        # When several files have the same first term, any of them may be the one that contains later terms.
        files_by_first_term = {
            first_term: list(group)
            for first_term, group in groupby(shard, lambda index: files[index][0])
        }
        for first_term, next_first_term in pairwise([*files_by_first_term, None]):
            if bisect_left(terms, first_term) < (
                len(terms)
                if next_first_term is None
                else bisect_right(terms, next_first_term)
            ):
                file_indices.update(files_by_first_term[first_term])
    return file_indices


def find_candidate_files_per_batch(files: list[list], batches: Batches) -> Batches:
    """Apply ``find_candidate_files`` to each batch of terms."""
    for batch in batches:
        yield pa.record_batch(
            {
                "number": pa.array(
                    find_candidate_files(files, batch["term"].unique().to_pylist()),
                    "int64",
                )
            }
        )


class Block:
    """An inverted index over a batch of titles, so that a seed reads only the postings of its own terms."""

    def __init__(self, titles: pa.RecordBatch, terms: pa.Array):
        rows, term_indices, weights = _entries(titles, terms)
        order = np.argsort(term_indices, kind="stable")
        self._n_titles = len(titles)
        self._rows = rows[order]
        self._weights = weights[order]
        self._keys = term_indices[order].astype(np.int64) * len(titles) + self._rows
        self._starts = np.searchsorted(term_indices[order], np.arange(len(terms) + 1))
        self._highest = np.zeros(len(terms))
        np.maximum.at(self._highest, term_indices, weights)
        self.n_entries_read = 0

    def _sums(self, seed_terms: np.ndarray, seed_weights: np.ndarray) -> np.ndarray:
        """Return each title's partial dot product with the seed over ``seed_terms``."""
        counts = self._starts[seed_terms + 1] - self._starts[seed_terms]
        postings = np.arange(counts.sum()) + np.repeat(
            self._starts[seed_terms + 1] - np.cumsum(counts), counts
        )
        self.n_entries_read += len(postings)
        return np.bincount(
            self._rows[postings],
            self._weights[postings] * np.repeat(seed_weights, counts),
            self._n_titles,
        )

    def _sums_for(
        self, titles: np.ndarray, seed_terms: np.ndarray, seed_weights: np.ndarray
    ) -> np.ndarray:
        """Compute ``_sums`` for a subset of titles. For a small subset, binary-search the postings instead of scanning."""
        if (
            len(titles) * len(seed_terms)
            >= (self._starts[seed_terms + 1] - self._starts[seed_terms]).sum()
        ):
            return self._sums(seed_terms, seed_weights)[titles]
        lookup_keys = seed_terms.astype(np.int64)[:, None] * self._n_titles + titles
        positions = np.minimum(
            np.searchsorted(self._keys, lookup_keys), len(self._keys) - 1
        )
        self.n_entries_read += lookup_keys.size
        return seed_weights @ (
            self._weights[positions] * (self._keys[positions] == lookup_keys)
        )

    def reaching(
        self, seed_terms: np.ndarray, seed_weights: np.ndarray, bar: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and cosines of titles whose cosine with a seed is positive and at least ``bar``.

        Uses MaxScore pruning, with the seed's terms ordered rarest first. The contribution of each suffix of the terms
        is bounded by their maximum weights in the block and by the suffix's L2 norm. A match must contain one of the
        essential terms, which are those before that upper bound drops below the threshold.
        """
        weight_bounds, squared_norms = (
            np.cumsum(values[::-1])[::-1]
            for values in (seed_weights * self._highest[seed_terms], seed_weights**2)
        )
        upper_bounds = np.append(np.minimum(weight_bounds, np.sqrt(squared_norms)), 0)
        n_essential = np.count_nonzero(upper_bounds[:-1] >= bar)
        if not n_essential:
            return np.arange(0), np.zeros(0)
        partial_scores = self._sums(
            seed_terms[:n_essential], seed_weights[:n_essential]
        )
        candidates = np.flatnonzero(
            (partial_scores > 0) & (partial_scores >= bar - upper_bounds[n_essential])
        )
        cosines = partial_scores[candidates] + self._sums_for(
            candidates, seed_terms[n_essential:], seed_weights[n_essential:]
        )
        return candidates[cosines >= bar], cosines[cosines >= bar]


def select_top_candidates(shared: Broadcast, batches: Batches) -> Batches:
    """Yield each batch's candidates for the ``top_n`` of every broadcast seed, breaking ties by lower id.

    A seed's ``bar`` is its pruning threshold: a cosine that ``top_n`` titles are known to reach. It is tightened
    after each batch.
    """
    seeds = shared.value
    terms = seeds["terms"].flatten().unique()
    _, seed_terms, seed_weights = _entries(seeds, terms)
    split_points = np.cumsum(seeds["terms"].value_lengths())[:-1]
    vectors = list(
        zip(np.split(seed_terms, split_points), np.split(seed_weights, split_points))
    )
    queries = seeds.select(["same_type", "top_n", "bar"]).to_pylist()
    seed_types = pc.index_in(seeds["type"], seeds["type"]).to_numpy()
    top_cosines = [[] for _ in queries]
    for batch in filter(len, batches):
        batch = batch.sort_by("show_id")
        seed_rows = (
            pc.index_in(seeds["show_id"], batch["show_id"]).fill_null(-1).to_numpy()
        )
        types = (
            pc.index_in(batch["type"], seeds["type"], skip_nulls=True)
            .fill_null(-1)
            .to_numpy()
        )
        block, results = Block(batch, terms), []
        for seed_index, (query, vector) in enumerate(zip(queries, vectors)):
            candidates, cosines = block.reaching(*vector, query["bar"] - TIE_TOLERANCE)
            is_eligible = (candidates != seed_rows[seed_index]) & (
                (types[candidates] == seed_types[seed_index]) | (not query["same_type"])
            )
            candidates = candidates[is_eligible]
            cosines = cosines[is_eligible]
            n = query["top_n"]
            if len(candidates) > n:
                top_indices = np.argpartition(
                    candidates - len(batch) * np.rint(cosines * 1e9).astype(np.int64), n
                )[:n]
                candidates = candidates[top_indices]
                cosines = cosines[top_indices]
            results.append((np.full(len(candidates), seed_index), candidates, cosines))
            top_cosines[seed_index] = sorted(
                [*top_cosines[seed_index], *cosines.tolist()]
            )[-n:]
            if len(top_cosines[seed_index]) == n:
                query["bar"] = max(query["bar"], top_cosines[seed_index][0])
        seed_indices, candidates, cosines = map(np.concatenate, zip(*results))
        yield pa.record_batch(
            {
                "seed_show_id": seeds["show_id"].take(seed_indices),
                "same_type": seeds["same_type"].take(seed_indices),
                "show_id": batch["show_id"].take(candidates),
                "cosine": cosines.astype(float),
            }
        )


def find_nearest_in_block(n: int, block: pa.Table) -> pa.Table:
    """Return ``ids`` and ``cosines`` of each anchored title's ``n`` nearest neighbors in a block with hashed terms."""
    anchored_ids = block["show_id"].filter(block["is_anchored"]).combine_chunks()
    block = block.take(np.unique(block["show_id"].to_numpy(), return_index=True)[1])
    ids, terms, weights = (
        block[name].combine_chunks() for name in ("show_id", "terms", "weights")
    )
    block_size = len(ids)
    n_neighbors = min(n, len(ids))

    # Terms that occur in only one title of the block contribute to no cosine, so they get no matrix column.
    _, term_indices, doc_freqs = np.unique(
        terms.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[term_indices] > 1
    rows = terms.value_parent_indices().to_numpy()[is_shared]
    values = weights.flatten().to_numpy()[is_shared]
    chunk_ids, columns = np.divmod(
        (np.cumsum(doc_freqs > 1) - 1)[term_indices[is_shared]], _TERMS_PER_BLOCK
    )
    cosines = np.zeros((block_size, block_size))
    for chunk_id in range(chunk_ids.max(initial=-1) + 1):
        in_chunk = chunk_ids == chunk_id
        matrix = np.zeros((block_size, columns[in_chunk].max() + 1))
        matrix[rows[in_chunk], columns[in_chunk]] = values[in_chunk]
        cosines += matrix @ matrix.T
    np.fill_diagonal(cosines, 0)

    # Break ties by lower id so that the result is deterministic.
    top_indices = np.argpartition(
        np.arange(block_size) - block_size * np.rint(cosines * 1e9),
        n_neighbors - 1,
        axis=1,
    )[:, :n_neighbors]
    offsets = np.arange(block_size + 1, dtype=np.int32) * n_neighbors
    return pa.table(
        {
            "seed_show_id": ids,
            "ids": pa.ListArray.from_arrays(offsets, ids.take(top_indices.ravel())),
            "cosines": pa.ListArray.from_arrays(
                offsets, np.take_along_axis(cosines, top_indices, axis=1).ravel()
            ),
        }
    ).filter(pc.is_in(ids, anchored_ids))


def _before(values: np.ndarray, row_starts: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sum within each row, given the start offset of each value's row."""
    prefix_sums = np.cumsum(np.insert(values, 0, 0, axis=0), axis=0)[:-1]
    return prefix_sums - prefix_sums[row_starts]


def build_prefix_signatures(min_cosine: float, batches: Batches) -> Batches:
    """Yield a row for each hashed term (``bucket``) whose suffix norm (``reach``) is at least ``min_cosine``.

    The suffix is the part of the vector from that term on. Its signature (``outline``) hashes its terms into bins
    and stores the quantized L2 norm of each bin, rounded up.
    """
    for batch in (
        full_batch.slice(offset, _TITLES_PER_BATCH)
        for full_batch in batches
        for offset in range(0, len(full_batch), _TITLES_PER_BATCH)
    ):
        terms = batch["terms"].flatten().to_numpy()
        squared_weights = batch["weights"].flatten().to_numpy() ** 2
        lengths = batch["terms"].value_lengths().to_numpy()
        rows = np.repeat(np.arange(len(batch)), lengths)
        bins = terms % _N_BINS
        squared_suffix_norms = 1 - _before(squared_weights, np.searchsorted(rows, rows))
        prefix_indices = np.flatnonzero(squared_suffix_norms >= min_cosine**2)
        prefix_rows = rows[prefix_indices]
        prefix_contributions = np.zeros((len(prefix_indices), _N_BINS))
        prefix_contributions[np.arange(len(prefix_indices)), bins[prefix_indices]] = (
            squared_weights[prefix_indices]
        )
        squared_bin_norms = np.bincount(
            rows * _N_BINS + bins, squared_weights, len(batch) * _N_BINS
        ).reshape(-1, _N_BINS)[prefix_rows]
        squared_bin_norms -= _before(
            prefix_contributions, np.searchsorted(prefix_rows, prefix_rows)
        )
        signatures = np.ceil(np.sqrt(squared_bin_norms.clip(0, 1)) * _N_STEPS).astype(
            np.uint8
        )
        yield pa.record_batch(
            {
                "vector_id": batch["vector_id"].take(prefix_rows),
                "n_terms": lengths[prefix_rows],
                "bucket": terms[prefix_indices],
                "reach": np.sqrt(squared_suffix_norms[prefix_indices]),
                "outline": pa.array(map(np.ndarray.tobytes, signatures), pa.binary()),
            }
        )


def _iter_candidate_pairs(
    tiles: np.ndarray, reach: np.ndarray, signatures: np.ndarray, min_cosine: float
) -> Iterator[tuple]:
    """Yield index arrays of pairs whose signature dot product reaches ``min_cosine``.

    Rows must be sorted by tile, then by descending suffix norm (``reach``).
    """
    _, starts, sizes = np.unique(tiles, return_index=True, return_counts=True)
    threshold = np.floor(min_cosine * _N_STEPS**2)
    ends = np.repeat(starts + sizes, sizes)
    is_small_tile = sizes <= _FEW_OUTLINES
    a = np.flatnonzero(np.repeat(is_small_tile, sizes))
    for offset in range(1, _FEW_OUTLINES):
        a = a[a + offset < ends[a]]
        a = a[reach[a] * reach[a + offset] >= min_cosine]
        matches = a[
            np.einsum(
                "ij,ij->i", signatures[a], signatures[a + offset], dtype=np.float32
            )
            >= threshold
        ]
        yield matches, matches + offset
    for start in starts[~is_small_tile]:
        matrix = signatures[start : ends[start]].astype(np.float32)
        suffix_norms = reach[start : ends[start]]
        for chunk_start in range(0, len(suffix_norms), _SLAB_OUTLINES):
            if (
                stop := np.count_nonzero(
                    suffix_norms * suffix_norms[chunk_start] >= min_cosine
                )
            ) <= chunk_start + 1:
                break
            products = (
                matrix[chunk_start : chunk_start + _SLAB_OUTLINES]
                @ matrix[chunk_start:stop].T
            )
            a, b = np.divmod(
                np.flatnonzero(products >= np.float32(threshold)), stop - chunk_start
            )
            yield start + chunk_start + a[a < b], start + chunk_start + b[a < b]


def find_candidate_pairs(min_cosine: float, batches: Batches) -> Batches:
    """Yield the pairs within each ``tile`` of a partition whose cosine may reach ``min_cosine``.

    Pairs whose rows have the same non-negative ``side`` are skipped.
    """
    if not (batches := list(filter(len, batches))):
        return
    (rows,) = (
        pa.Table.from_batches(batches)
        .sort_by([("tile", "ascending"), ("reach", "descending")])
        .to_batches()
    )
    batches.clear()
    tiles, suffix_norms, sides = (
        rows[name].to_numpy() for name in ("tile", "reach", "side")
    )
    signatures = np.frombuffer(
        rows["outline"].buffers()[2], np.uint8, len(rows) * _N_BINS
    ).reshape(-1, _N_BINS)
    for a, b in _iter_candidate_pairs(tiles, suffix_norms, signatures, min_cosine):
        if (is_eligible := (sides[a] != sides[b]) | (sides[a] < 0)).any():
            pair_indices = {"a": a[is_eligible], "b": b[is_eligible]}.items()
            names = ("vector_id", "n_terms")
            yield pa.record_batch(
                {
                    f"{name}_{suffix}": rows[name].take(indices)
                    for suffix, indices in pair_indices
                    for name in names
                }
            )


def merge_connected(batches: Batches) -> Batches:
    """Find the connected components of one partition's edges.

    Each node's ``root`` is the node in its local component with the lowest priority value (``lot_a`` or ``lot_b``).
    """
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    priorities = np.empty(len(endpoints.dictionary), np.int64)
    priorities[endpoints.indices.to_numpy()] = np.append(
        edges["lot_a"].to_numpy(), edges["lot_b"].to_numpy()
    )
    priority_order = np.argsort(priorities)
    nodes = endpoints.dictionary.take(priority_order)
    a, b = np.argsort(priority_order)[endpoints.indices.to_numpy()].reshape(2, -1)

    # Union-find: attach each root to its smallest adjacent root, then compress paths by pointer jumping.
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root = root[root]
        is_unmerged = root[a] != root[b]
        a, b = root[a[is_unmerged]], root[b[is_unmerged]]
    yield pa.record_batch({"node": nodes, "root": nodes.take(root)})
