"""Detect and remove long passages that are exact or near duplicates of an earlier passage in the corpus.

1. Tokenize documents into word shingles. For each of several hash functions, a document's compact windows encode
   the MinHash of every span of the minimum passage length, as intervals of start positions.
2. Pair each window whose MinHash occurs elsewhere with the earliest window that has it. This resolves most
   duplicates in linear time, even when thousands of documents share a passage.
3. Use an interval join to find the start positions at which enough hashes point to the same source.
4. Verify those candidates against an excerpt of the source using exact Jaccard similarity.
5. Step 3 can miss an exact duplicate whose parts occur in different earlier texts. Wherever all MinHashes occur
   elsewhere and no source matches exactly, look up the span's fingerprint instead. No exact duplicate is missed.
6. Step 3 can also miss a near duplicate if an older, less similar text contains its MinHashes. The duplicate and its
   true source then differ from that text in the same places. So build narrow compact windows, called *seeds* (the
   ``branches`` column), over the shingles missing from a span's best candidate. Compare each shared seed that could
   still be removed with all its earlier occurrences, using the surrounding shingles as context. The best match goes
   through the interval join and is verified as in step 4.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    dense_rank,
    desc,
    explode,
    expr,
    lit,
    struct,
)

from reelshelf.functions.formulas import aliased_columns
from reelshelf.llm import alignment, arrays, frames, packed
from reelshelf.llm.alignment import find_first_matches
from reelshelf.llm.arrays import Batches, splitmix64
from reelshelf.llm.compact_windows import build_compact_windows, find_overlap_spans
from reelshelf.llm.frames import DOCUMENT_KEY_COLUMNS, prefiltered_join
from reelshelf.llm.words import TokenizedTexts, combine_hashes
from reelshelf.operators.combine import union_by_name
from reelshelf.session import freeing_shuffles
from reelshelf.sources.workspace import PersistFn, materialize, scratch

_SOURCE_KEY_COLUMNS = ["source_id", "source_variant"]
_EXCERPT_COLUMNS = [*_SOURCE_KEY_COLUMNS, "source_start", "source_end"]
_SPAN_PAIR_SCHEMA = "start long, end long, source_id long, source_variant int, source_start long, source_end long"
_CANDIDATE_SPAN_SCHEMA = (
    f"doc_id long, variant int, {_SPAN_PAIR_SCHEMA}, is_paired boolean, n_agreeing int"
)
_IS_SELF_MATCH_EXPR = "source_id = doc_id AND source_variant = variant AS is_own"
_PASSAGES_SCHEMA = f"passages array<struct<{_SPAN_PAIR_SCHEMA}, similarity double>>"

# A window's start positions range from ``farthest`` to ``nearest`` tokens before its center, ``at``.
_POSITION_FIELDS = [("key", "i8"), ("doc_id", "i8"), ("variant", "i4"), ("at", "i4")]
_WINDOW_DTYPE = np.dtype([*_POSITION_FIELDS, ("farthest", "i2"), ("nearest", "i2")])
_FINGERPRINT_DTYPE = np.dtype([*_POSITION_FIELDS, ("found", "?")])
_SEED_DTYPE = np.dtype(_POSITION_FIELDS)

# Excerpt bounds are aligned to multiples of this, so that many copies of a passage request the same few excerpts.
_EXCERPT_GRID = 32
_BYTES_PER_WORD = 6
# A seed's candidate sources are searched in tiles of _TILE_ROWS: one tile first, then _GROWTH times as many each round.
_TILE_ROWS, _GROWTH = 256, 32


@dataclass(frozen=True)
class PassageMatchConfig:
    """Match criteria: at least ``min_words`` words and a Jaccard similarity to the source of at least ``threshold``.

    Words are runs of non-whitespace with A to Z lowercased, and similarity is computed over shingle sets. A passage
    begins and ends with shingles of its source. A candidate requires ``min_agreeing`` of ``n_hashes`` hashes to match.
    The defaults give 98% recall for minimum-length passages at the threshold.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    n_hashes: int = 6
    min_agreeing: int = 3

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.min_words < 1 << 15
            and 1 <= self.min_agreeing <= self.n_hashes
        ):
            raise ValueError(
                "A shingle must fit in a passage, and no more hashes can agree than there are."
            )

    @property
    def width(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def branch_width(self) -> int:
        """The seed window width: the minimum number of new shingles that a single edit introduces."""
        return max(self.shingle_words - 1, 1)


def _build_window_records(
    rule: PassageMatchConfig, block: pa.RecordBatch
) -> np.ndarray:
    """Build the compact window records of a batch of documents for every hash function.

    One window can represent both a span and an overlapping duplicate of it. Windows that might are emitted twice.
    """
    block = block.take(
        np.unique(
            [block[name].to_numpy() for name in DOCUMENT_KEY_COLUMNS],
            axis=1,
            return_index=True,
        )[1]
    )
    shingles, offsets = TokenizedTexts(block["text"], fold_case=True).shingles(
        rule.shingle_words
    )
    records = []
    is_duplicate = arrays.is_duplicate_in_row(shingles, offsets)
    for multiplier in splitmix64(np.arange(rule.n_hashes)) | 1:
        hashes = shingles * multiplier
        doc_indices, low, center, high = build_compact_windows(
            hashes, offsets, rule.width
        )
        windows = packed.records(
            _WINDOW_DTYPE,
            key=splitmix64(hashes[center]),
            **{
                name: block[name].to_numpy()[doc_indices]
                for name in DOCUMENT_KEY_COLUMNS
            },
            at=center - offsets[doc_indices],
            farthest=np.minimum(center - low, rule.width - 1),
            nearest=np.maximum(center - high + rule.width, 0),
        )
        records += [windows, windows[is_duplicate[center]]]
    return np.concatenate(records)


def _with_earliest_source(shared: DataFrame, keep: PersistFn) -> DataFrame:
    """Add to each record the document of the earliest record with its key, and the position ``shift`` to that record."""
    with_leader = frames.with_leader_by_key(
        keep(shared).withColumn("place", struct(*DOCUMENT_KEY_COLUMNS, "at")),
        "key",
        keep,
    )
    source_cols = aliased_columns(
        source_id="leader.doc_id",
        source_variant="leader.variant",
        shift="leader.at - at",
    )
    return with_leader.select(
        "*", *source_cols, *aliased_columns(is_first="leader = place")
    ).drop("leader", "place")


def _sweep_window_overlaps(
    windows: pa.RecordBatch, keys: list[str], n_hashes: int, margin: int
) -> pa.RecordBatch:
    """Return the start position spans where ``n_hashes`` windows with the same ``keys`` overlap, with their source spans.

    Each group of windows is offset into its own coordinate range, so a single sweep-line pass handles all groups.
    """
    is_group_start = arrays.is_run_start(*(windows[name].to_numpy() for name in keys))
    group_offsets = (np.cumsum(is_group_start) << 33) + (1 << 32)
    centers, farthest, nearest, shifts = (
        windows[name].to_numpy() for name in ("at", "farthest", "nearest", "shift")
    )
    window_starts = group_offsets + centers - farthest
    window_ends = group_offsets + centers - nearest + 1
    starts, ends = find_overlap_spans(window_starts, window_ends, n_hashes, margin)

    span_indices = np.searchsorted(ends, window_starts, "right")
    in_span = np.append(starts, np.iinfo(np.int64).max)[span_indices] < window_ends
    min_shifts = np.full(len(starts), 1 << 32)
    max_shifts = np.full(len(starts), -1 << 32)
    np.minimum.at(min_shifts, span_indices[in_span], shifts[in_span].astype(np.int64))
    np.maximum.at(max_shifts, span_indices[in_span], shifts[in_span].astype(np.int64))

    group_rows = np.flatnonzero(is_group_start)[(starts >> 33) - 1]
    starts = np.maximum(starts - group_offsets[group_rows], 0)
    ends = ends - group_offsets[group_rows]
    return pa.record_batch(
        {
            **{name: windows[name].take(group_rows) for name in DOCUMENT_KEY_COLUMNS},
            "start": starts,
            "end": ends,
            **{name: windows[name].take(group_rows) for name in _SOURCE_KEY_COLUMNS},
            "source_start": np.maximum(starts + min_shifts, 0),
            "source_end": ends + max_shifts,
            "is_paired": np.full(len(group_rows), keys != DOCUMENT_KEY_COLUMNS),
            "n_agreeing": np.full(len(group_rows), n_hashes, np.int32),
        }
    )


def _find_candidate_spans(windows: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    """Find start position spans where enough hashes agree on a source (``is_paired``) or all hashes occur elsewhere.

    Spans where at least ``min_agreeing`` hashes occur elsewhere (*regions*) are also returned as unpaired, with a
    lower ``n_agreeing``.
    """

    def sweep_partition(batches: Batches) -> Batches:
        for batch in arrays.rebatch_by_group(batches, DOCUMENT_KEY_COLUMNS):
            paired = batch.filter(pc.invert(batch["is_first"]))
            yield _sweep_window_overlaps(
                paired,
                DOCUMENT_KEY_COLUMNS + _SOURCE_KEY_COLUMNS,
                rule.min_agreeing,
                rule.width,
            )
            for n_agreeing in {rule.n_hashes, rule.min_agreeing}:
                yield _sweep_window_overlaps(batch, DOCUMENT_KEY_COLUMNS, n_agreeing, 0)

    sorted_windows = (
        windows.repartition(*DOCUMENT_KEY_COLUMNS)
        .distinct()
        .drop("key")
        .sortWithinPartitions(*DOCUMENT_KEY_COLUMNS, *_SOURCE_KEY_COLUMNS)
    )
    return sorted_windows.mapInArrow(sweep_partition, _CANDIDATE_SPAN_SCHEMA)


def _extract_excerpts(texts: pa.Array, asked: pa.Array) -> dict:
    words = TokenizedTexts(texts)
    doc_indices = pc.list_parent_indices(asked).to_numpy()
    ranges = asked.flatten()
    last_word = (
        np.minimum(ranges.field("source_end").to_numpy(), words.counts[doc_indices])
        - 1
        + words.offsets[doc_indices]
    )
    first_word = np.minimum(
        ranges.field("source_start").to_numpy() + words.offsets[doc_indices], last_word
    )
    excerpts = pa.array(
        [
            words.data[start:end]
            for start, end in zip(words.starts[first_word], words.ends[last_word])
        ],
        pa.binary(),
    )
    return {
        "excerpts": arrays.to_list_array(
            excerpts, np.searchsorted(doc_indices, np.arange(len(texts) + 1))
        )
    }


def _with_excerpts(
    candidates: DataFrame, texts: DataFrame, rule: PassageMatchConfig, keep: PersistFn
) -> DataFrame:
    """Join each candidate to its source excerpt. The join is salted to spread hot excerpts across tasks."""
    candidates = candidates.withColumns(
        {
            "source_start": expr(f"source_start div {_EXCERPT_GRID} * {_EXCERPT_GRID}"),
            "source_end": expr(
                f"ceil((source_end + {rule.min_words}) / {_EXCERPT_GRID}) * {_EXCERPT_GRID}"
            ),
            "salt": expr(f"pmod(hash(doc_id), {frames.get_shuffle_partitions(texts)})"),
        }
    )
    excerpt_salts = candidates.groupBy(_EXCERPT_COLUMNS).agg(
        *aliased_columns(salts="collect_set(salt)")
    )
    requests = excerpt_salts.groupBy(_SOURCE_KEY_COLUMNS).agg(
        collect_list(struct("source_start", "source_end", "salts"))
    )
    requests = keep(requests.toDF(*DOCUMENT_KEY_COLUMNS, "asked"))
    sources = prefiltered_join(texts, requests, weight="size(flatten(asked.salts))")
    extracted = frames.with_computed_columns(
        sources, ["text", "asked"], _extract_excerpts, "excerpts array<binary>"
    )
    excerpts = extracted.selectExpr(
        *DOCUMENT_KEY_COLUMNS, "inline(arrays_zip(asked, excerpts))"
    ).select(*DOCUMENT_KEY_COLUMNS, "asked.*", "excerpts")
    excerpts = (
        excerpts.distinct()
        .withColumn("salts", explode("salts"))
        .toDF(*_EXCERPT_COLUMNS, "salt", "excerpt")
    )
    return candidates.join(excerpts, [*_EXCERPT_COLUMNS, "salt"])


class _ShingledTexts:
    """Per-text shingles, plus a fingerprint of every span of the minimum passage length (``wordings``)."""

    def __init__(self, texts: pa.Array, rule: PassageMatchConfig):
        shingles, offsets = TokenizedTexts(texts, fold_case=True).shingles(
            rule.shingle_words
        )
        fingerprints = shingles
        for step in [
            *range(rule.shingle_words, rule.width - 1, rule.shingle_words),
            rule.width - 1,
        ]:
            fingerprints = combine_hashes(fingerprints, np.roll(shingles, -step))
        self.shingles = np.split(shingles, offsets[1:-1])
        self.wordings = [
            row[: max(len(row) - rule.width + 1, 0)]
            for row in np.split(splitmix64(fingerprints), offsets[1:-1])
        ]


def _align_passages(
    span_pair: dict,
    span_shingles: np.ndarray,
    other: np.ndarray,
    match_positions: np.ndarray,
    rule: PassageMatchConfig,
) -> Iterator:
    """Yield the similar spans within a candidate pair, as word offsets from the start of each text."""
    start = span_pair["start"]
    source_start = span_pair["source_start"]
    similar_spans = alignment.find_similar_spans(
        span_shingles, other, match_positions, rule.width, rule.threshold
    )
    for low, high, source_low, source_high, similarity in similar_spans:
        bounds = {"start": start + low, "end": start + high + rule.shingle_words - 1}
        source_bounds = {
            "source_start": source_start + source_low,
            "source_end": source_start + source_high + rule.shingle_words - 1,
        }
        yield {**span_pair, **bounds, **source_bounds, "similarity": similarity}


def _to_struct_list_array(rows: list[tuple], *names: str) -> pa.Array:
    """Build an array-of-structs column from rows that hold one array per named field."""
    fields = dict(zip(names, map(np.concatenate, zip(*rows))))
    return arrays.to_list_array(
        arrays.to_struct_array(**fields),
        arrays.lengths_to_offsets(np.array([len(row[0]) for row in rows])),
    )


def _build_seeds(
    shingles: list[np.ndarray],
    unmatched_positions: list[np.ndarray],
    rule: PassageMatchConfig,
) -> pa.Array:
    """Return each text's seeds: ``key, at`` of the narrow compact windows within runs of ``unmatched_positions``."""
    hashes = np.concatenate(
        [
            doc_shingles[indices]
            for doc_shingles, indices in zip(shingles, unmatched_positions)
        ]
    )
    positions = np.concatenate(unmatched_positions)
    offsets = arrays.lengths_to_offsets(
        np.array([len(indices) for indices in unmatched_positions])
    )
    run_starts = np.flatnonzero(
        arrays.is_run_start(
            arrays.offsets_to_row_indices(offsets),
            positions - np.arange(len(positions)),
        )
    )
    centers = np.sort(
        build_compact_windows(
            hashes, np.append(run_starts, len(positions)), rule.branch_width
        )[2]
    )
    seeds = arrays.to_struct_array(
        key=splitmix64(hashes[centers]).view(np.int64), at=positions[centers]
    )
    return arrays.to_list_array(seeds, np.searchsorted(centers, offsets))


def _verify_candidates(
    rule: PassageMatchConfig, texts: pa.Array, candidates: pa.Array, suspects: pa.Array
) -> dict:
    """Verify each text's candidates against their source excerpts.

    Returns the verified ``passages`` and, as ``unsettled``, the fingerprints in ``suspects`` spans that no excerpt
    contains. ``known`` is a bitmap of the shingles found in any excerpt. ``branches`` holds each region's seeds, built
    from the shingles missing from both its best candidate and the sources of verified passages.
    """
    flat_candidates = candidates.flatten()
    docs = _ShingledTexts(texts, rule)
    excerpts = _ShingledTexts(flat_candidates.field("excerpt"), rule)
    span_pairs = iter(enumerate(flat_candidates.field("pairing").to_pylist()))
    passages = [[] for _ in texts]
    unresolved = []
    known_bitmaps = []
    unmatched_positions = []
    for doc_idx, (n_candidates, unpaired_spans) in enumerate(
        zip(candidates.value_lengths().to_pylist(), suspects.to_pylist())
    ):
        fingerprints = docs.wordings[doc_idx]
        is_unresolved, is_found = np.zeros((2, len(fingerprints)), bool)
        is_known, has_source, is_unmatched = np.zeros(
            (3, len(docs.shingles[doc_idx])), bool
        )
        for span in unpaired_spans:
            if span["n_agreeing"] == rule.n_hashes:
                is_unresolved[span["start"] : span["end"]] = True
        match_groups = [np.arange(0)]
        for excerpt_idx, span_pair in islice(span_pairs, n_candidates):
            start, end, source_start = (
                span_pair["start"],
                span_pair["end"],
                span_pair["source_start"],
            )
            self_offset = start - source_start if span_pair.pop("is_own") else np.inf
            span_shingles = docs.shingles[doc_idx][start : end + rule.width - 1]
            source_shingles = excerpts.shingles[excerpt_idx]
            match_positions = find_first_matches(
                span_shingles, source_shingles, self_offset
            )
            match_groups += (
                start + aligned
                for aligned in alignment.group_by_diagonal(
                    match_positions, rule.width * (1 - rule.threshold)
                )
            )
            matched = start + np.flatnonzero(match_positions >= 0)
            is_known[matched] = True
            if not (
                aligned_passages := list(
                    _align_passages(
                        span_pair, span_shingles, source_shingles, match_positions, rule
                    )
                )
            ):
                continue
            passages[doc_idx] += aligned_passages
            for passage in aligned_passages:
                is_found[passage["start"] : passage["end"] - rule.min_words + 1] = True
                has_source[
                    matched[
                        slice(*matched.searchsorted([passage["start"], passage["end"]]))
                    ]
                ] = True
            exact_matches = find_first_matches(
                fingerprints[start:end], excerpts.wordings[excerpt_idx], self_offset
            )
            is_unresolved[start:end] &= (exact_matches < 0) | ~is_found[start:end]
        for span in unpaired_spans:
            if span["n_agreeing"] == rule.min_agreeing:
                region = span["start"], span["end"] + rule.width - 1
                is_unmatched[slice(*region)] = True
                is_unmatched[
                    max(
                        (
                            group[slice(*group.searchsorted(region))]
                            for group in match_groups
                        ),
                        key=len,
                    )
                ] = False
        unresolved.append(
            (
                fingerprints[is_unresolved].view(np.int64),
                np.flatnonzero(is_unresolved),
                is_found[is_unresolved],
            )
        )
        known_bitmaps.append(np.packbits(is_known).tobytes())
        unmatched_positions.append(np.flatnonzero(is_unmatched & ~has_source))

    return {
        "passages": passages,
        "unsettled": _to_struct_list_array(unresolved, "key", "at", "found"),
        "known": known_bitmaps,
        "branches": _build_seeds(docs.shingles, unmatched_positions, rule),
    }


def _find_duplicate_key_entries(
    verified: DataFrame, column: str, dtype: np.dtype
) -> DataFrame:
    """Return the entries of a persisted array ``column`` whose key is not unique, with their document keys."""

    def to_records(block: pa.RecordBatch) -> np.ndarray:
        entries = block[column].flatten()
        doc_indices = pc.list_parent_indices(block[column]).to_numpy()
        fields = {
            field.name: entries.field(field.name).to_numpy(zero_copy_only=False)
            for field in entries.type
        }
        return packed.records(
            dtype,
            **fields,
            **{
                name: block[name].to_numpy()[doc_indices]
                for name in DOCUMENT_KEY_COLUMNS
            },
        )

    entry_lists = verified.select(*DOCUMENT_KEY_COLUMNS, column)
    return packed.find_duplicate_key_records(
        entry_lists,
        to_records,
        dtype,
        frames.compute_sum(entry_lists, f"size({column}.at)"),
    )


def _find_exact_duplicates(
    verified: DataFrame, rule: PassageMatchConfig, keep: PersistFn
) -> DataFrame:
    """Build passages from unresolved fingerprints that occur earlier, excluding those within a verified passage."""
    shared_fingerprints = _find_duplicate_key_entries(
        verified, "unsettled", _FINGERPRINT_DTYPE
    )
    duplicates = (
        _with_earliest_source(shared_fingerprints, keep)
        .filter("NOT is_first AND NOT found")
        .select(*DOCUMENT_KEY_COLUMNS, *_SOURCE_KEY_COLUMNS, "shift", "at")
    )
    diagonal_keys = [*DOCUMENT_KEY_COLUMNS, *_SOURCE_KEY_COLUMNS, "shift"]
    run_id = col("at") - dense_rank().over(
        Window.partitionBy(diagonal_keys).orderBy("at")
    )
    runs = (
        duplicates.distinct().withColumn("run", run_id).groupBy(*diagonal_keys, "run")
    )
    passages = runs.agg(
        *aliased_columns(
            start="bigint(min(at))", end=f"bigint(max(at)) + {rule.min_words}"
        )
    )
    source_cols = aliased_columns(
        source_start="start + shift", source_end="end + shift", similarity="1D"
    )
    return passages.select(
        *DOCUMENT_KEY_COLUMNS, "start", "end", *_SOURCE_KEY_COLUMNS, *source_cols
    )


def _flag_query_seeds(
    rule: PassageMatchConfig, branches: pa.Array, known: pa.Array, cuts: pa.Array
) -> dict:
    """Flag the shared seeds that need a source lookup (``asks``).

    A seed is a query if it is not already marked for removal and enough of its context may occur elsewhere.
    """
    query_flags = []
    neighbor_offsets = np.arange(1 - rule.branch_width, rule.branch_width)
    for seeds, bitmap, removed_spans in zip(
        branches, known.to_pylist(), cuts.to_pylist()
    ):
        positions = seeds.values.field("at").to_numpy()
        may_match = np.unpackbits(np.frombuffer(bitmap, np.uint8))
        is_retained = np.ones(len(may_match), bool)
        for span in removed_spans or ():
            is_retained[span["start"] : span["end"] - rule.shingle_words + 1] = False
        may_match.put(positions[:, None] + neighbor_offsets, 1, mode="clip")
        dense_spans = alignment.find_dense_spans(
            np.flatnonzero(may_match), rule.width, rule.threshold
        )
        query_flags.append(
            is_retained[positions] & alignment.is_in_spans(positions, *dense_spans)
        )
    return {
        "asks": arrays.to_list_array(
            np.concatenate(query_flags),
            arrays.lengths_to_offsets(branches.value_lengths().to_numpy()),
        )
    }


def _extract_seed_contexts(
    rule: PassageMatchConfig, texts: pa.Array, branches: pa.Array
) -> dict:
    """Return each seed's context (``surroundings``) as 32-bit shingles, padded beyond the text with non-matching values."""
    shingles, offsets = TokenizedTexts(texts, fold_case=True).shingles(
        rule.shingle_words
    )
    doc_indices = pc.list_parent_indices(branches).to_numpy()[:, None]
    centers = branches.flatten().field("at").to_numpy()[:, None]
    positions = centers + np.arange(1 - rule.width, rule.width)
    in_bounds = (positions >= 0) & (positions < np.diff(offsets)[doc_indices])
    padding = splitmix64(
        arrays.row_sums(shingles, offsets, np.uint64)[doc_indices]
        + positions.view(np.uint64)
    )
    contexts = np.where(
        in_bounds, shingles.take(offsets[doc_indices] + positions, mode="clip"), padding
    ).astype(np.uint32)
    seed_counts = branches.value_lengths().to_numpy()
    return {
        "surroundings": arrays.to_list_array(
            arrays.pack_matrix(contexts), arrays.lengths_to_offsets(seed_counts)
        )
    }


def _select_candidate_seeds(
    verified: DataFrame, cuts: DataFrame, rule: PassageMatchConfig, keep: PersistFn
) -> DataFrame:
    """Return ``key, at, asks`` of each document's seeds (``branches``) that are queries or share a key with a query."""
    shared_seeds = _find_duplicate_key_entries(
        verified, "branches", _SEED_DTYPE
    ).groupBy(DOCUMENT_KEY_COLUMNS)
    shared_seeds = shared_seeds.agg(
        *aliased_columns(branches="collect_list(struct(key, at))")
    )
    joined = shared_seeds.join(
        verified.select(*DOCUMENT_KEY_COLUMNS, "known"), DOCUMENT_KEY_COLUMNS
    ).join(cuts, DOCUMENT_KEY_COLUMNS, "left")
    flagged = frames.with_computed_columns(
        joined,
        ["branches", "known", "cuts"],
        partial(_flag_query_seeds, rule),
        "asks array<boolean>",
    )
    seeds = flagged.selectExpr(
        *DOCUMENT_KEY_COLUMNS, "inline(arrays_zip(branches, asks))"
    )
    seeds = keep(seeds.select(*DOCUMENT_KEY_COLUMNS, "branches.*", "asks"))
    query_keys = keep(
        seeds.groupBy("key")
        .agg(*aliased_columns(size="count(*)", asks="any(asks)"))
        .filter("asks")
        .drop("asks")
    )
    candidate_seeds = frames.join_lookup_table(seeds, query_keys, "key").filter(
        "size IS NOT NULL"
    )
    return keep(
        candidate_seeds.groupBy(DOCUMENT_KEY_COLUMNS).agg(
            *aliased_columns(branches="collect_list(struct(key, at, asks))")
        )
    )


def _match_in_tiles(rule: PassageMatchConfig, batches: Batches) -> Batches:
    """Pair each query seed (``asks``) with its best source among the earlier non-query seeds in its tile."""
    for batch in arrays.rebatch_by_group(batches, ["key", "tile"]):
        is_query = batch["asks"].to_numpy(zero_copy_only=False)
        positions = batch["at"].to_numpy()
        doc_indices = np.cumsum(
            arrays.is_run_start(
                *(batch[name].to_numpy() for name in DOCUMENT_KEY_COLUMNS)
            )
        )
        contexts = (
            arrays.flatten_to_bytes(batch["surroundings"])[0]
            .view(np.uint32)
            .reshape(len(positions), -1)
        )
        tile_starts = np.flatnonzero(
            arrays.is_run_start(batch["key"].to_numpy(), batch["tile"].to_numpy())
        )
        pairs = []
        for start, end in pairwise([*tile_starts.tolist(), len(positions)]):
            source_indices = start + np.flatnonzero(~is_query[start:end])
            tile = None
            for query_idx in start + np.flatnonzero(is_query[start:end]):
                if len(earlier := source_indices[source_indices < query_idx]):
                    tile = tile or alignment.ContextWindows(
                        contexts[start:end], rule.threshold
                    )
                    self_offsets = np.where(
                        doc_indices[earlier] == doc_indices[query_idx],
                        positions[query_idx] - positions[earlier],
                        contexts.shape[1],
                    )
                    if (
                        source_idx := tile.best_source(
                            query_idx - start, earlier - start, self_offsets
                        )
                    ) is not None:
                        pairs.append((query_idx, start + source_idx))
        queries, sources = (
            batch.select([*DOCUMENT_KEY_COLUMNS, "at"]).take(indices)
            for indices in np.array(pairs, int).reshape(-1, 2).T
        )
        yield pa.record_batch(
            [*queries.columns, *sources.columns],
            [*DOCUMENT_KEY_COLUMNS, "at", *_SOURCE_KEY_COLUMNS, "source_at"],
        )


def _match_seeds_to_sources(
    branches: DataFrame, rule: PassageMatchConfig, keep: PersistFn
) -> DataFrame:
    """Return one source for each persisted query seed that has any. Sources are deduplicated by key and context."""
    sources = branches.groupBy("key", "surroundings").agg(
        *aliased_columns(place="min(struct(doc_id, variant, at))")
    )
    sources = keep(
        sources.select("key", "surroundings", "place.*", *aliased_columns(asks="false"))
    )
    seeds = sources.unionByName(branches.filter("asks"))
    hash_expr = "xxhash64(doc_id, variant, at)"
    grid_aggs = aliased_columns(
        n_rows=f"ceil(count_if(asks) / {_TILE_ROWS})",
        n_columns=f"ceil(count_if(NOT asks) / {_TILE_ROWS})",
    )
    grid_sizes = keep(
        seeds.groupBy("key").agg(*grid_aggs, *aliased_columns(size="count(*)"))
    )
    max_columns = grid_sizes.agg(F.max("n_columns")).first()[0]
    matches = []
    column_range = range(1)
    while column_range.start < max_columns:
        columns_expr = f"slice(sequence(0L, n_columns - 1), {column_range.start + 1}, {len(column_range)})"
        cell_cols = aliased_columns(
            rows=f"if(asks, array(pmod({hash_expr}, n_rows)), sequence(0L, n_rows - 1))",
            column=f"explode(if(asks, {columns_expr}, array(pmod({hash_expr}, n_columns))))",
        )
        assigned = frames.join_lookup_table(seeds, grid_sizes, "key").select(
            *seeds.columns, *cell_cols
        )
        assigned = assigned.filter(
            f"column >= {column_range.start} AND column < {column_range.stop}"
        ).withColumn("row", explode("rows"))
        tiles = assigned.select(
            *seeds.columns, *aliased_columns(tile="shiftleft(row, 32) + column")
        )
        tiles = tiles.repartition(frames.get_shuffle_partitions(tiles), "key", "tile")
        sorted_tiles = tiles.sortWithinPartitions(
            "key", "tile", *DOCUMENT_KEY_COLUMNS, "at", desc("asks")
        )
        match_schema = "doc_id long, variant int, at int, source_id long, source_variant int, source_at int"
        matches.append(
            keep(sorted_tiles.mapInArrow(partial(_match_in_tiles, rule), match_schema))
        )
        seeds = seeds.join(
            matches[-1].withColumn("asks", lit(True)),
            [*DOCUMENT_KEY_COLUMNS, "at", "asks"],
            "left_anti",
        )
        column_range = range(column_range.stop, column_range.stop * _GROWTH)
    earliest_source = aliased_columns(
        source="min(struct(source_id, source_variant, source_at - at AS shift))"
    )
    return (
        union_by_name(matches)
        .groupBy(*DOCUMENT_KEY_COLUMNS, "at")
        .agg(*earliest_source)
        .select(*DOCUMENT_KEY_COLUMNS, "at", "source.*")
    )


def _verify_seed_candidates(
    rule: PassageMatchConfig, texts: pa.Array, candidates: pa.Array, cuts: pa.Array
) -> dict:
    """Return each text's verified ``passages`` that cover at least one word not already in ``cuts``."""
    flat_candidates = candidates.flatten()
    docs = _ShingledTexts(texts, rule)
    excerpts = _ShingledTexts(flat_candidates.field("excerpt"), rule)
    span_pairs = zip(flat_candidates.field("pairing").to_pylist(), excerpts.shingles)
    passages = [[] for _ in texts]
    for doc_idx, (n_candidates, removed_spans) in enumerate(
        zip(candidates.value_lengths().to_pylist(), cuts.to_pylist())
    ):
        is_removed = np.zeros(
            len(docs.shingles[doc_idx]) + rule.shingle_words - 1, bool
        )
        for span in removed_spans or ():
            is_removed[span["start"] : span["end"]] = True
        for span_pair, source_shingles in islice(span_pairs, n_candidates):
            start = span_pair["start"]
            end = span_pair["end"]
            offset = span_pair["start"] - span_pair["source_start"]
            if is_removed[start : end + rule.min_words - 1].all():
                continue
            span_shingles = docs.shingles[doc_idx][start : end + rule.width - 1]
            shift = offset + span_pair.pop("shift")
            match_positions = alignment.find_nearest_matches(
                span_shingles,
                source_shingles,
                shift,
                offset if span_pair.pop("is_own") else np.inf,
            )
            for passage in _align_passages(
                span_pair, span_shingles, source_shingles, match_positions, rule
            ):
                if not is_removed[passage["start"] : passage["end"]].all():
                    is_removed[passage["start"] : passage["end"]] = True
                    passages[doc_idx].append(passage)
    return {"passages": passages}


def _with_seed_matches(
    passages: DataFrame,
    verified: DataFrame,
    texts: DataFrame,
    rule: PassageMatchConfig,
    keep: PersistFn,
) -> DataFrame:
    """Extend the persisted ``passages`` with passages that share a seed with their source."""
    removed_spans = keep(
        passages.groupBy(DOCUMENT_KEY_COLUMNS).agg(
            *aliased_columns(cuts="collect_set(struct(start, end))")
        )
    )
    candidate_seeds = _select_candidate_seeds(verified, removed_spans, rule, keep)
    if candidate_seeds.isEmpty():
        return passages
    seed_texts = prefiltered_join(texts, candidate_seeds, weight="size(branches)")
    with_contexts = frames.with_computed_columns(
        seed_texts,
        ["text", "branches"],
        partial(_extract_seed_contexts, rule),
        "surroundings array<binary>",
    )
    seeds = with_contexts.selectExpr(
        *DOCUMENT_KEY_COLUMNS, "inline(arrays_zip(branches, surroundings))"
    )
    windows = _match_seeds_to_sources(
        keep(seeds.select(*DOCUMENT_KEY_COLUMNS, "branches.*", "surroundings")),
        rule,
        keep,
    )

    def sweep_partition(batches: Batches) -> Batches:
        for batch in arrays.rebatch_by_group(batches, DOCUMENT_KEY_COLUMNS):
            yield _sweep_window_overlaps(
                batch,
                [*DOCUMENT_KEY_COLUMNS, *_SOURCE_KEY_COLUMNS, "shift"],
                1,
                rule.width,
            )

    windows = windows.select(
        "*", *aliased_columns(farthest=str(rule.width - 1), nearest="0")
    ).repartition(*DOCUMENT_KEY_COLUMNS)
    spans = keep(
        windows.sortWithinPartitions(
            *DOCUMENT_KEY_COLUMNS, *_SOURCE_KEY_COLUMNS, "shift"
        ).mapInArrow(sweep_partition, _CANDIDATE_SPAN_SCHEMA)
    )
    candidates = _with_excerpts(
        spans.withColumn("shift", expr("source_end - end")), texts, rule, keep
    )
    span_pair_expr = f"struct({', '.join(_EXCERPT_COLUMNS)}, start, end, shift, {_IS_SELF_MATCH_EXPR}) AS pairing"
    candidates_by_doc = candidates.groupBy(DOCUMENT_KEY_COLUMNS).agg(
        *aliased_columns(
            candidates=f"sort_array(collect_list(struct({span_pair_expr}, excerpt)))"
        )
    )
    candidate_texts = prefiltered_join(
        texts, spans.select(DOCUMENT_KEY_COLUMNS), how="left_semi"
    ).dropDuplicates(DOCUMENT_KEY_COLUMNS)
    joined = candidate_texts.join(candidates_by_doc, DOCUMENT_KEY_COLUMNS).join(
        removed_spans, DOCUMENT_KEY_COLUMNS, "left"
    )
    seed_matches = frames.with_computed_columns(
        joined,
        ["text", "candidates", "cuts"],
        partial(_verify_seed_candidates, rule),
        _PASSAGES_SCHEMA,
    )
    return passages.unionByName(
        seed_matches.selectExpr(*DOCUMENT_KEY_COLUMNS, "inline(passages)")
    )


def find_duplicate_passages(
    docs: DataFrame, rule: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Find passages in ``docs`` (``doc_id, text``) that duplicate one in a lower-id document or earlier in the same text.

    Each row gives the ``similarity`` between the zero-based word range ``[start, end)`` of ``doc_id`` and the range
    ``[source_start, source_end)`` of ``source_id``. Passages may overlap. Null and short texts produce no passages.
    Duplicate rows count as one document. Rows that share only an id are separate documents, distinguished by
    ``variant`` and ``source_variant``. A variant of -1 marks a surrogate for a null id, which sorts last.
    """
    texts = frames.with_document_key(docs)
    n_windows = (
        2
        * rule.n_hashes
        / rule.width
        * frames.compute_sum(texts, "octet_length(text)")
        / _BYTES_PER_WORD
    )
    with scratch(docs.sparkSession) as keep, freeing_shuffles(docs.sparkSession):
        sorted_texts = texts.sortWithinPartitions(DOCUMENT_KEY_COLUMNS)
        shared_windows = packed.find_duplicate_key_records(
            sorted_texts, partial(_build_window_records, rule), _WINDOW_DTYPE, n_windows
        )
        spans = keep(
            _find_candidate_spans(_with_earliest_source(shared_windows, keep), rule)
        )

        span_pair_expr = f"struct({', '.join(_EXCERPT_COLUMNS)}, start, end, {_IS_SELF_MATCH_EXPR}) AS pairing"
        candidate_aggs = aliased_columns(
            candidates=f"sort_array(collect_list(if(is_paired, struct({span_pair_expr}, excerpt), NULL)))",
            suspects="sort_array(collect_list(if(is_paired, NULL, struct(start, end, n_agreeing))))",
        )
        candidates = _with_excerpts(spans.filter("is_paired"), texts, rule, keep)
        candidates_by_doc = (
            candidates.unionByName(spans.filter("NOT is_paired"), True)
            .groupBy(DOCUMENT_KEY_COLUMNS)
            .agg(*candidate_aggs)
        )
        candidate_texts = prefiltered_join(
            texts, spans.select(DOCUMENT_KEY_COLUMNS), how="left_semi"
        )
        verified = frames.with_computed_columns(
            candidate_texts.dropDuplicates(DOCUMENT_KEY_COLUMNS).join(
                candidates_by_doc, DOCUMENT_KEY_COLUMNS
            ),
            ["text", "candidates", "suspects"],
            partial(_verify_candidates, rule),
            f"{_PASSAGES_SCHEMA}, unsettled array<struct<key long, at int, found boolean>>, "
            "known binary, branches array<struct<key long, at int>>",
        )
        verified = keep(
            verified.select(
                *DOCUMENT_KEY_COLUMNS, "passages", "unsettled", "known", "branches"
            )
        )
        near_duplicates = verified.selectExpr(*DOCUMENT_KEY_COLUMNS, "inline(passages)")
        passages = near_duplicates.unionByName(
            keep(_find_exact_duplicates(verified, rule, keep))
        )
        return materialize(_with_seed_matches(passages, verified, texts, rule, keep))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> dict:
    """Remove each word span with its trailing whitespace, or with its leading whitespace at the end of a text."""
    has_spans = spans.is_valid()
    words, spans = TokenizedTexts(texts.filter(has_spans)), spans.filter(has_spans)
    word_offsets = words.offsets[pc.list_parent_indices(spans).to_numpy()]
    starts, ends = (
        spans.flatten().field(name).to_numpy() + word_offsets
        for name in ("start", "end")
    )
    starts, ends = arrays.merge_spans(starts, ends)
    is_removed = np.zeros(len(words.starts), bool)
    is_removed[arrays.concat_ranges(starts, ends - starts)] = True

    cleaned_texts = []
    for doc_idx, (start, end) in enumerate(pairwise(words.offsets)):
        boundaries = np.r_[
            words.text_offsets[doc_idx],
            words.starts[start + 1 : end],
            words.text_offsets[doc_idx + 1] - 1,
        ]
        retained_spans = np.flatnonzero(
            np.diff(~is_removed[start:end], prepend=False, append=False)
        ).reshape(-1, 2)
        retained_text = b"".join(
            words.data[low:high] for low, high in boundaries[retained_spans]
        )
        cleaned_texts.append(
            retained_text.rstrip() if is_removed[end - 1] else retained_text
        )
    n_removed = np.zeros(len(texts), np.int64)
    n_removed[has_spans.to_numpy(zero_copy_only=False)] = arrays.row_sums(
        is_removed, words.offsets
    )
    replaced = pc.replace_with_mask(
        texts.cast(pa.binary()), has_spans, pa.array(cleaned_texts, pa.binary())
    )
    return {"text": replaced.view(pa.string()), "n_removed_words": n_removed}


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the ``passages`` from ``find_duplicate_passages`` from ``docs``, keeping the first occurrence of each.

    Adds ``n_removed_words`` and the sorted ``source_ids`` of the removed passages, overwriting columns with those
    names. Other columns pass through. No rows are dropped: a null text stays null, and a text may become empty.
    """
    spans_col = frames.temp_column_name()
    source_ids_expr = (
        f"sort_array(collect_set({frames.original_id_expr(*_SOURCE_KEY_COLUMNS)}))"
    )
    spans_by_doc = passages.groupBy(DOCUMENT_KEY_COLUMNS).agg(
        *aliased_columns(
            **{spans_col: "collect_set(struct(start, end))"}, source_ids=source_ids_expr
        )
    )
    docs_with_spans = frames.join_documents(
        docs, spans_by_doc, weight=f"size({spans_col})"
    )
    cleaned = frames.with_computed_columns(
        docs_with_spans,
        ["text", spans_col],
        _remove_spans,
        "text string, n_removed_words long",
    )
    return cleaned.drop(spans_col).withColumn(
        "source_ids", expr("coalesce(source_ids, array())")
    )
