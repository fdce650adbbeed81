"""Corpus-wide removal of duplicate and near-duplicate lines.

Each normalised line gets a SimHash (Charikar 2002), in which every bit is a majority vote over hashed features.
Two fingerprints whose Hamming distance is less than their number of blocks must match in at least one block, so blocks
serve as join keys (Manku, Jain and Das Sarma 2007). The first blocks are computed from all distinct words, so an edit
flips a few bits in each of them. The next blocks are each computed from three character n-grams, sampled consistently
across lines. An edit affects only a few of these, so some still match even after many typos. Short lines also get
gapped blocks, each omitting different words, so that one of them skips a changed word.
Candidate pairs are verified by edit similarity, and the first line of each connected component is kept.
"""

from dataclasses import dataclass
from functools import cache, partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, make_valid_utf8

from reelshelf.functions.formulas import aliased_columns
from reelshelf.llm import arrays
from reelshelf.llm.arrays import (
    Batches,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from reelshelf.llm.edit_distance import are_similar
from reelshelf.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    prefiltered_join,
    join_documents,
    with_document_key,
)
from reelshelf.llm.linking import (
    MatchCriteria,
    PairPredicate,
    deduplicate_to_nodes,
    with_component_leader,
)
from reelshelf.llm.words import ALPHANUMERIC, TokenizedTexts
from reelshelf.session import freeing_shuffles
from reelshelf.sources.workspace import materialize, scratch

# Votes are counted for eight bits at once, one per byte of a 64-bit sum, so each counter holds at most 255.
_LOW_BITS = np.uint64(0x0101010101010101)
_MAX_VOTES = 255
# Even unrelated long lines share most short n-grams, so the n-gram length doubles from this byte offset onwards.
_LONG_LINE_THRESHOLD = 384
_N_VOTERS = 3
_LINES_PER_SORT = 8
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_NGRAM_SENTINEL = np.uint64((1 << 64) - 1)
_NON_WORD_TO_SPACE = bytes(
    byte if is_word_byte else ord(" ") for byte, is_word_byte in enumerate(ALPHANUMERIC)
)


def _tokenize_lowercase(lines: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(pc.utf8_lower(lines), ALPHANUMERIC)


def _join_words(words: TokenizedTexts) -> pa.Array:
    """Join each line's words with single spaces and return them as a binary array."""
    data = np.frombuffer(words.data.translate(_NON_WORD_TO_SPACE), np.uint8)
    keep_mask = data != ord(" ")
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[words.ends[words.offsets[1:][words.counts > 0] - 1]] = False
    lengths = row_sums(words.ends - words.starts, words.offsets) + np.maximum(
        words.counts - 1, 0
    )
    return arrays.to_binary_array(data[keep_mask], lengths_to_offsets(lengths))


def _majority_vote_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bits set in over half of each line's 64-bit hashes.

    ``counts`` gives the number of hashes per line, which must be at least one.
    """
    n_chunks = -(-counts // _MAX_VOTES)
    chunk_starts = np.repeat(
        lengths_to_offsets(counts)[:-1], n_chunks
    ) + _MAX_VOTES * concat_ranges(0, n_chunks)
    votes = np.stack(
        [
            np.add.reduceat(hashes >> shift & _LOW_BITS, chunk_starts)
            for shift in range(8)
        ],
        axis=1,
    ).view(np.uint8)
    chunk_offsets = lengths_to_offsets(n_chunks)
    majority = votes[chunk_offsets[:-1]] > (counts // 2).astype(np.uint8)[:, None]
    for line in np.flatnonzero(n_chunks > 1):
        majority[line] = (
            votes[chunk_offsets[line] : chunk_offsets[line + 1]].sum(axis=0)
            > counts[line] // 2
        )
    return np.packbits(majority).view(np.uint64)


def _hash_gapped_blocks(
    words: TokenizedTexts, line_indices: np.ndarray, n_blocks: int
) -> np.ndarray:
    """Hash each selected line ``n_blocks`` times, omitting every ``n_blocks``-th word from a different start offset.

    A block that omits no word, or over half of the letters, is set to 0, which never matches.
    """
    counts = words.counts[line_indices]
    word_indices = concat_ranges(words.offsets[line_indices], counts)
    positions = concat_ranges(0, counts)
    offsets = lengths_to_offsets(counts)
    hashes = splitmix64(words.hashes[word_indices] + positions.view(np.uint64))
    lengths = words.ends[word_indices] - words.starts[word_indices]
    blocks = np.zeros((len(line_indices), n_blocks), np.uint32)
    n_letters = row_sums(lengths, offsets)
    for gap in range(n_blocks):
        keep_mask = positions % n_blocks != gap
        n_remaining = row_sums(lengths * keep_mask, offsets)
        is_valid = (n_remaining < n_letters) & (2 * n_remaining >= n_letters)
        blocks[is_valid, gap] = (
            row_sums(hashes * keep_mask, offsets, np.uint64)[is_valid].astype(np.uint32)
            | 1
        )
    return blocks


def _mix32_inplace(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to 32-bit values in place."""
    values *= np.uint32(0x85EBCA6B)
    values ^= values >> 15
    return values


@cache
def _densification_offsets(n_draws: int, turn: int) -> np.ndarray:
    """Return the offset from each bin to the bin it copies from in densification round ``turn``."""
    return np.argsort(splitmix64(np.arange(n_draws) + turn * n_draws)) - np.arange(
        n_draws
    )


def _sample_ngrams(
    lines: pa.Array, gram_bytes: int, n_draws: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample ``n_draws`` character n-grams per line and return their 32-bit hashes and relative positions.

    Uses one permutation hashing (Li, Owen and Zhang 2012): the hash range is split into one bin per sample and each
    bin keeps its minimum, so a single pass is enough. Empty bins are filled from other bins (densification), in an
    order that is the same for all lines.
    """
    data, offsets = arrays.flatten_to_bytes(
        pc.binary_join_element_wise(lines, bytes(gram_bytes), b"")
    )
    n_grams = np.maximum(np.diff(offsets) - 2 * gram_bytes + 1, 1)

    def expand_to_bytes(
        prefix_lengths: np.ndarray, prefix_values: np.ndarray, fill_value: int
    ) -> np.ndarray:
        values = arrays.interleave(
            prefix_values, np.full_like(prefix_values, fill_value)
        ).astype(np.uint32)
        return np.repeat(
            values, arrays.interleave(prefix_lengths, np.diff(offsets) - prefix_lengths)
        )

    # An n-gram is hashed from its first four and last four bytes.
    window_hashes = _mix32_inplace(
        np.ndarray(
            len(data) + 12, "<u4", data.tobytes() + bytes(16), strides=(1,)
        ).copy()
    )
    short_hashes = _mix32_inplace(
        window_hashes[: len(data) + gram_bytes] * _HASH_MULTIPLIER
        + window_hashes[gram_bytes - 4 :][: len(data) + gram_bytes]
    )
    hashes = expand_to_bytes(
        np.minimum(n_grams, _LONG_LINE_THRESHOLD),
        np.zeros_like(n_grams),
        _HASH_MULTIPLIER,
    )
    hashes *= short_hashes[gram_bytes:]
    hashes += short_hashes[: len(data)]
    # N-grams that run past the end of their line go to an extra row of bins, which is discarded.
    bins = expand_to_bytes(
        n_grams, n_draws * np.arange(len(lines)), n_draws * len(lines)
    )
    bins += hashes // np.uint32((1 << 32) // n_draws + 1)
    packed = np.arange(len(data), dtype=np.uint64)
    packed.view(np.uint32)[1::2] = hashes
    samples = np.full((len(lines) + 1, n_draws), _NGRAM_SENTINEL)
    np.minimum.at(samples.ravel(), bins, packed)

    flat_samples = samples[:-1].ravel()
    empty_bins = np.flatnonzero(flat_samples == _NGRAM_SENTINEL)
    draw_indices = empty_bins - empty_bins // n_draws * n_draws
    rounds = count()
    while len(empty_bins):
        flat_samples[empty_bins] = copied = flat_samples.take(
            empty_bins
            + _densification_offsets(n_draws, next(rounds)).take(draw_indices)
        )
        still_empty = np.flatnonzero(copied == _NGRAM_SENTINEL)
        empty_bins = empty_bins.take(still_empty)
        draw_indices = draw_indices.take(still_empty)
    positions, gram_hashes = (
        samples[:-1].view(np.uint32)[:, half::2] for half in (0, 1)
    )
    return gram_hashes, (positions - offsets[:-1, None]) / n_grams[:, None]


@dataclass(frozen=True)
class SimHash:
    """Matches lines whose fingerprints are close and whose edit similarity is at least ``threshold``.

    Lines are normalised to lower-case words separated by single spaces, without ASCII punctuation. A fingerprint
    consists of 32-bit blocks: ``n_whole_blocks`` from all words, ``n_gram_blocks`` from n-grams of ``gram_bytes``
    bytes, and ``n_gapped_blocks`` for lines of at most ``short_words`` words. An n-gram hashes differently in each of
    ``n_zones`` zones along the line, so unrelated lines rarely collide just because they share a few common words.

    Fingerprints are close if they match in at least one block and differ in at most the fraction ``max_difference``
    of the word bits or ``max_gram_difference`` of the n-gram bits. This finds nearly all lines of ten or more words
    with up to a fifth of their words replaced or a typo in every second word, but misses many lines with typos in
    most of their words.
    """

    threshold: float = 0.8
    n_whole_blocks: int = 4
    max_difference: float = 0.25
    n_gram_blocks: int = 28
    gram_bytes: int = 6
    n_zones: int = 4
    max_gram_difference: float = 0.41
    n_gapped_blocks: int = 4
    short_words: int = 14

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not 4 <= self.gram_bytes <= 8:
            raise ValueError(
                "SimHash needs a threshold in (0, 1] and n-grams of 4 to 8 bytes."
            )
        if any(
            n < 2 or n % 2
            for n in (self.n_whole_blocks, self.n_gram_blocks, self.n_gapped_blocks)
        ):
            raise ValueError("SimHash needs an even number of blocks of each kind.")

    @property
    def n_blocks(self) -> int:
        return self.n_whole_blocks + self.n_gram_blocks + self.n_gapped_blocks

    def _gram_blocks(self, lines: pa.Array) -> np.ndarray:
        """Compute each block as the bitwise majority of three n-grams, each with its own seed and zone boundaries."""
        seeds = splitmix64(np.arange(_N_VOTERS * self.n_gram_blocks))
        gram_hashes, positions = _sample_ngrams(lines, self.gram_bytes, len(seeds))
        zones = (
            (positions * self.n_zones + seeds / (1 << 64))
            .astype(np.int64)
            .view(np.uint64)
        )
        a, b, c = np.hsplit(
            splitmix64((zones << 32 | gram_hashes) + seeds).astype(np.uint32), _N_VOTERS
        )
        return a & b | a & c | b & c

    def fingerprints(
        self, lines: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices, normalised-text digests and fingerprint matrix of the lines that contain words."""
        words = _tokenize_lowercase(lines)
        non_empty = np.flatnonzero(words.counts)
        digests = row_sums(
            splitmix64(words.hashes + concat_ranges(0, words.counts).view(np.uint64)),
            words.offsets,
            np.uint64,
        )

        # Pack the line index above the word hash, so sorting a few lines at a time groups each line's duplicate words.
        word_keys = (
            arrays.offsets_to_row_indices(words.offsets).view(np.uint64) << 32
            | words.hashes >> 32
        )
        for start, end in pairwise(
            [*words.offsets[::_LINES_PER_SORT].tolist(), len(word_keys)]
        ):
            word_keys[start:end].sort()
        word_keys = word_keys[arrays.is_run_start(word_keys)]
        features = word_keys.astype(np.uint32)
        counts = np.bincount((word_keys >> 32).view(np.int64), minlength=len(lines))[
            non_empty
        ]

        fingerprints = np.zeros((len(non_empty), self.n_blocks // 2), np.uint64)
        for block_pair in range(self.n_whole_blocks // 2):
            fingerprints[:, block_pair] = _majority_vote_bits(
                splitmix64(features + np.uint64(block_pair << 32)), counts
            )
        blocks = fingerprints.view(np.uint32)
        is_short = words.counts[non_empty] <= self.short_words
        blocks[:, self.n_whole_blocks : -self.n_gapped_blocks] = self._gram_blocks(
            _join_words(words).take(non_empty)
        )
        blocks[is_short, -self.n_gapped_blocks :] = _hash_gapped_blocks(
            words, non_empty[is_short], self.n_gapped_blocks
        )
        return non_empty, digests[non_empty], fingerprints

    def are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of fingerprints shares a block and is within either Hamming distance limit."""
        diff_bits = left ^ right
        section_starts = (
            np.array([0, self.n_whole_blocks, self.n_whole_blocks + self.n_gram_blocks])
            // 2
        )
        word_distance, gram_distance, _ = np.add.reduceat(
            np.bitwise_count(diff_bits), section_starts, axis=1, dtype=np.int32
        ).T
        is_close = word_distance <= self.max_difference * 32 * self.n_whole_blocks
        is_close |= gram_distance <= self.max_gram_difference * 32 * self.n_gram_blocks
        is_close[is_close] = (
            (diff_bits[is_close].view(np.uint32) == 0)
            & (left[is_close].view(np.uint32) != 0)
        ).any(axis=1)
        return is_close

    def _buckets(self, batch: pa.RecordBatch) -> np.ndarray:
        blocks = (
            arrays.unpack_matrix(batch["sketch"]).view(np.uint32) * _HASH_MULTIPLIER
        )
        return (
            blocks.astype(np.uint64) << 32 | np.arange(self.n_blocks, dtype=np.uint64)
        ) * (blocks != 0)

    def _exact_test(self, lines: pa.Array) -> PairPredicate:
        normalised = (
            _join_words(_tokenize_lowercase(lines))
            .cast(pa.string())
            .to_numpy(zero_copy_only=False)
        )
        return lambda a, b: np.array(
            are_similar(zip(normalised[a], normalised[b]), self.threshold)
        )

    def likeness(self) -> MatchCriteria:
        return MatchCriteria(
            self.n_blocks, self._buckets, self.are_close, self._exact_test
        )

    def list_lines(self, batches: Batches) -> Batches:
        """Explode documents into one fingerprinted row per line, skipping lines without words."""
        for batch in arrays.split_batches(batches):
            lines = pc.split_pattern(batch["text"].fill_null(""), "\n")
            offsets = lines.offsets.to_numpy()
            non_empty, digests, fingerprints = self.fingerprints(lines.flatten())
            doc_indices = arrays.offsets_to_row_indices(offsets)[non_empty]
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(doc_indices)
                        for name in DOCUMENT_KEY_COLUMNS
                    },
                    "line_no": (non_empty - offsets[doc_indices]).astype(np.int32),
                    "digest": digests.view(np.int64),
                    "sketch": arrays.pack_matrix(fingerprints),
                }
            )


def _find_duplicate_lines(docs: DataFrame, simhash: SimHash) -> DataFrame:
    """Return the line numbers to remove for each document key that has duplicate lines."""
    texts_df = with_document_key(docs).withColumn("text", make_valid_utf8("text"))
    lines_df = texts_df.mapInArrow(
        simhash.list_lines,
        "doc_id long, variant int, line_no int, digest long, sketch binary",
    )
    with scratch(docs.sparkSession) as persist, freeing_shuffles(docs.sparkSession):
        # The per-line sketches can be released once those of the distinct lines are persisted.
        with scratch(docs.sparkSession) as persist_temp:
            sketches_df = persist_temp(
                lines_df.selectExpr(
                    "struct(doc_id, variant, line_no) AS place", "digest", "sketch"
                )
            )
            items_df = persist(sketches_df.drop("sketch"))
            nodes_df = deduplicate_to_nodes(sketches_df, persist)

        def attach_texts(candidates_df: DataFrame) -> DataFrame:
            agg_exprs = aliased_columns(
                numbers="collect_list(line_no)", nodes="collect_list(node)"
            )
            requested_df = persist(
                candidates_df.select("node", "place.*")
                .groupBy(DOCUMENT_KEY_COLUMNS)
                .agg(*agg_exprs)
            )
            matched_df = prefiltered_join(
                texts_df, requested_df, weight="1 + size(numbers) / 8"
            )
            split_df = matched_df.selectExpr(
                "numbers", "nodes", r"split(text, '\n') AS lines"
            )
            exploded_df = split_df.selectExpr(
                "inline(zip_with(numbers, nodes, (n, id) -> (id AS node, lines[n] AS text)))"
            )
            # Joining on node avoids a second shuffle when the texts from duplicate rows are dropped.
            return exploded_df.join(candidates_df, "node")

        duplicates_df = with_component_leader(
            items_df, nodes_df, simhash.likeness(), attach_texts, persist
        ).filter("place != leader")
        agg_exprs = aliased_columns(removed_lines="sort_array(collect_set(line_no))")
        return materialize(
            duplicates_df.select("place.*")
            .groupBy(DOCUMENT_KEY_COLUMNS)
            .agg(*agg_exprs)
        )


def remove_duplicate_lines(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Deduplicate lines across ``docs`` (``doc_id, text``), keeping the first of each group by ID, then position.

    Adds ``removed_lines``, the zero-based numbers of the removed lines, replacing any existing column of that name.
    Other columns pass through. Lines are split on line feeds, and lines without words are always kept. No rows are
    dropped: a null text stays null, and a text may become empty. Identical rows count as one document and get the
    same result. Rows that share only an ID are separate documents, and null IDs sort last.
    """
    annotated_df = join_documents(
        docs,
        _find_duplicate_lines(docs, simhash),
        weight="1 + size(removed_lines) / 16",
    )
    kept_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), removed_lines), n -> lines[n])"
    # Bind the lines in a lambda: the optimiser could inline a separate column and repeat the split for every line.
    deduplicated_text_expr = rf"transform(array(split(text, '\n')), lines -> array_join({kept_lines_expr}, '\n'))[0]"
    updated_columns = {
        "text": expr(f"if(removed_lines IS NULL, text, {deduplicated_text_expr})"),
        "removed_lines": expr("coalesce(removed_lines, array())"),
    }
    return annotated_df.withColumns(updated_columns)
