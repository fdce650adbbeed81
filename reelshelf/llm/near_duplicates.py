"""Near-duplicate document detection using MinHash LSH and odd sketches.

LSH banding of the MinHash signatures generates candidate pairs. To estimate their similarity, each MinHash
sample flips one bit of a short bitmap, the odd sketch (Mitzenmacher, Pagh and Pham 2014). Samples shared by two
documents cancel out in the XOR of their bitmaps, so its popcount estimates how many differ, most accurately for
similar documents. Candidates not clearly below the threshold are verified against their full shingle sets.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from reelshelf.functions.formulas import aliased_columns
from reelshelf.llm import arrays
from reelshelf.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    pack_matrix,
    row_sums,
    offsets_to_row_indices,
    is_run_start,
    scale,
    unpack_matrix,
)
from reelshelf.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    with_computed_columns,
    prefiltered_join,
    original_id_expr,
    join_documents,
    with_document_key,
    join_lookup_table,
)
from reelshelf.llm.linking import (
    MatchCriteria,
    PairPredicate,
    deduplicate_to_nodes,
    with_component_leader,
)
from reelshelf.llm.words import TokenizedTexts
from reelshelf.sources.workspace import PersistFn, materialize, scratch

# Discard a candidate pair if its estimated similarity is more than this many standard errors below the threshold.
_STANDARD_ERRORS = 6


@dataclass(frozen=True)
class MinHash:
    """Match documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words`` words
    yields a single shingle of all its words. With the default bands, the false negative rate for pairs exactly
    at the threshold is one in two million; a lower threshold requires fewer ``band_rows``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 48
    band_rows: int = 6
    sketch_bits: int = 512

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or self.shingle_words < 1
            or self.sketch_bits % 64
        ):
            raise ValueError(
                "MinHash needs a threshold in (0, 1], shingles of a word or more, and 64-bit words."
            )

    @property
    def n_samples(self) -> int:
        return self.n_bands * self.band_rows

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text, and their offsets."""
        hashes, offsets = TokenizedTexts(texts, fold_case=True).shingles(
            self.shingle_words, whole_if_shorter=True
        )
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_distinct = is_run_start(hashes, offsets_to_row_indices(offsets))
        return hashes[is_distinct], lengths_to_offsets(row_sums(is_distinct, offsets))

    def _samples(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's MinHash signature, with each minimum hashed together with its permutation index."""
        perm_ids = np.arange(self.n_samples, dtype=np.uint64)
        non_empty = np.flatnonzero(np.diff(offsets))
        values = hashes.astype(np.uint32)
        starts = offsets[non_empty]
        min_hashes = np.zeros((self.n_samples, len(offsets) - 1), np.uint32)
        permuted = np.empty_like(values)
        for row, multiplier in zip(
            min_hashes, splitmix64(perm_ids).astype(np.uint32) | 1
        ):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return splitmix64(np.ascontiguousarray(min_hashes.T) + (perm_ids << 32))

    def fingerprints(self, texts: pa.Array) -> dict:
        """Compute each text's shingle count, shingle set digest (null if empty), odd sketch and LSH buckets."""
        hashes, offsets = self.shingle_sets(texts)
        signatures = self._samples(hashes, offsets)
        n_texts = len(texts)
        bit_indices = (
            scale(signatures, self.sketch_bits)
            + self.sketch_bits * np.arange(n_texts)[:, None]
        )
        parities = (
            np.bincount(bit_indices.ravel(), minlength=n_texts * self.sketch_bits) % 2
            == 1
        )
        digests = [
            xxhash.xxh3_128_digest(hashes[a:b]) if a < b else None
            for a, b in pairwise(offsets.tolist())
        ]
        return {
            "n_shingles": np.diff(offsets),
            "digest": pa.array(digests, pa.binary()),
            "sketch": pack_matrix(
                np.packbits(parities).view(np.uint64).reshape(n_texts, -1)
            ),
            "buckets": pack_matrix(
                signatures.reshape(n_texts, self.n_bands, self.band_rows).sum(axis=2)
            ),
        }

    def estimate(
        self, left_sketches: np.ndarray, right_sketches: np.ndarray
    ) -> np.ndarray:
        """Estimate the Jaccard similarity of each pair from the Hamming distance between its odd sketches."""
        hamming_distance = np.bitwise_count(left_sketches ^ right_sketches).sum(axis=1)
        parity_bias = np.maximum(
            1 - 2 * hamming_distance / self.sketch_bits, 1 / self.sketch_bits
        )
        return np.maximum(
            1 + self.sketch_bits / (4 * self.n_samples) * np.log(parity_bias), 0
        )

    @property
    def standard_error(self) -> float:
        """Standard error of an estimate at the threshold, due to MinHash sampling and sketch bit collisions."""
        n_different = 2 * self.n_samples * (1 - self.threshold)
        sampling_var = self.threshold * (1 - self.threshold) / self.n_samples
        collision_var = (
            self.sketch_bits / 4 * math.expm1(4 * n_different / self.sketch_bits)
            - n_different
        )
        return math.sqrt(sampling_var + collision_var / (2 * self.n_samples) ** 2)

    def _exact_test(self, texts: pa.Array) -> PairPredicate:
        hashes, offsets = self.shingle_sets(texts)
        sets = np.split(hashes, offsets[1:-1])
        sizes = np.diff(offsets)
        # Upper bound on the overlap: a shingle that occurs in only one text cannot be in any intersection.
        max_overlap = row_sums(
            arrays.is_duplicate_in_row(hashes, offsets[[0, -1]]), offsets
        )

        def is_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            def meets_threshold(n_shared: np.ndarray) -> np.ndarray:
                return (
                    n_shared / (sizes[left] + sizes[right] - n_shared) >= self.threshold
                )

            overlap = np.minimum(max_overlap[left], max_overlap[right])
            for i in np.flatnonzero(meets_threshold(overlap)):
                overlap[i] = len(
                    np.intersect1d(sets[left[i]], sets[right[i]], assume_unique=True)
                )
            return meets_threshold(overlap)

        return is_match

    def _hopeful(self, members: DataFrame, persist: PersistFn) -> DataFrame:
        """Apply the prefix filter (Xiao, Wang, Lin and Yu 2008), ordering each group's shingles rarest first.

        At threshold ``t``, two matching sets share a shingle in both the first ``1 - t`` of the larger set and the
        first ``(1 - t) / (1 + t)`` of the smaller. Pages with only boilerplate in common share no such shingle.
        """

        def compute_shingles(texts: pa.Array) -> dict:
            hashes, offsets = self.shingle_sets(texts)
            return {"shingles": arrays.to_list_array(hashes.view(np.int64), offsets)}

        def in_prefix_expr(fraction: float) -> str:
            return f"rank <= {fraction}D * n_shingles + 1.000001"

        sets = with_computed_columns(
            members.select("key", "label", "root", "text"),
            ["text"],
            compute_shingles,
            "shingles array<long>",
        )
        postings = sets.selectExpr(
            "key", "label", "root", "size(shingles) AS n_shingles", "shingles"
        )
        postings = postings.selectExpr(
            "* EXCEPT (shingles)", "explode(shingles) AS shingle"
        )
        postings = persist(
            postings.selectExpr(
                "label", "root", "n_shingles", "xxhash64(key, shingle) AS shingle"
            )
        )
        counts = persist(
            postings.groupBy("shingle")
            .agg(*aliased_columns(size="count(*)"))
            .filter("size > 1")
        )
        rank = aliased_columns(
            rank="row_number() OVER (PARTITION BY label ORDER BY size NULLS FIRST, shingle)"
        )
        ranked = join_lookup_table(postings, counts, "shingle").select("*", *rank)
        in_short_prefix = aliased_columns(
            is_early=in_prefix_expr((1 - self.threshold) / (1 + self.threshold))
        )
        prefixes = ranked.filter(f"size > 1 AND {in_prefix_expr(1 - self.threshold)}")
        prefixes = persist(
            prefixes.select("label", "root", "shingle", *in_short_prefix)
        )
        agg_columns = aliased_columns(
            size="count(*)", unites="any(is_early) AND min(root) < max(root)"
        )
        linking_shingles = persist(
            prefixes.groupBy("shingle").agg(*agg_columns).filter("unites")
        )
        return (
            join_lookup_table(prefixes, linking_shingles, "shingle")
            .filter("unites")
            .select("label")
        )

    def likeness(self) -> MatchCriteria:
        min_estimate = self.threshold - _STANDARD_ERRORS * self.standard_error
        return MatchCriteria(
            self.n_bands,
            lambda batch: unpack_matrix(batch["buckets"]),
            lambda left, right: self.estimate(left, right) >= min_estimate,
            self._exact_test,
            self._hopeful,
        )


def _assign_leaders(docs: DataFrame, minhash: MinHash, persist: PersistFn) -> DataFrame:
    """Return each row's ``n_shingles``, its document key (``place``) and the key of its component's ``leader``."""
    keyed_docs = with_document_key(docs)
    fingerprint_schema = "n_shingles long, digest binary, sketch binary, buckets binary"
    fingerprints = with_computed_columns(
        keyed_docs, ["text"], minhash.fingerprints, fingerprint_schema
    )
    items = persist(
        fingerprints.selectExpr(
            "struct(doc_id, variant) AS place", "* EXCEPT (doc_id, variant, text)"
        )
    )

    def join_texts(candidates: DataFrame) -> DataFrame:
        return prefiltered_join(
            keyed_docs, candidates.select("*", "place.*").drop("place")
        )

    return with_component_leader(
        items,
        deduplicate_to_nodes(items, persist),
        minhash.likeness(),
        join_texts,
        persist,
    )


def label_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest id in the row's connected component; the document with that id is ``kept``.
    Null texts and texts without words match nothing. Duplicate rows get the same result, and rows with the same
    id but different texts are separate documents. Null ids sort last, so ``component_id`` is null only if every
    id in the component is null. Other columns are ignored.
    """
    key_columns = {"doc_id": "place", "component_id": "leader"}
    doc_id, component_id = aliased_columns(
        **{
            name: original_id_expr(f"{key}.doc_id", f"{key}.variant")
            for name, key in key_columns.items()
        }
    )
    with scratch(docs.sparkSession) as persist:
        labelled = _assign_leaders(docs, minhash, persist).select(
            doc_id, "n_shingles", component_id
        )
        return materialize(labelled.selectExpr("*", "doc_id <=> component_id AS kept"))


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the row with the smallest id in each ``label_near_duplicates`` component, with all its columns.

    Rows with the same id and text are also deduplicated, even if the text has no words.
    """
    with scratch(docs.sparkSession) as persist:
        labelled = _assign_leaders(docs, minhash, persist).selectExpr(
            "place.*", "place = leader AS leads"
        )
        duplicate_keys = materialize(
            labelled.groupBy(*DOCUMENT_KEY_COLUMNS, "leads")
            .count()
            .filter("NOT leads OR count > 1")
        )
    unique_docs = join_documents(
        docs, duplicate_keys.select(DOCUMENT_KEY_COLUMNS), "left_anti"
    )
    duplicate_leader_keys = duplicate_keys.filter("leads").select(DOCUMENT_KEY_COLUMNS)
    if duplicate_leader_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_documents(docs, duplicate_leader_keys, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )
