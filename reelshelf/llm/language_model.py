"""Score texts with an n-gram language model whose counts are stored in a broadcast log-frequency Bloom filter.

Texts are split on whitespace, lowercased (ASCII only) and terminated with an end-of-text token. A token's
probability starts from its add-one smoothed frequency and is interpolated with its relative frequency given each
longer context. A context's weight grows with its count, so a context missing from the filter has no effect.

A filter too large to broadcast stays partitioned into slices. Each block of texts then looks up its distinct n-grams
in those slices and receives one byte per n-gram. Both modes use the same filter bits and produce identical scores.
"""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id
from pyspark.sql.types import ArrayType, StructType

from reelshelf.functions.formulas import aliased_columns
from reelshelf.llm import bloom, packed
from reelshelf.llm.arrays import (
    Batches,
    split_batches,
    find,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    is_run_start,
    to_list_array,
)
from reelshelf.llm.bloom import (
    BYTES_PER_ENTRY,
    MAGNITUDE_EXPR,
    LogFrequencyFilter,
    StoredFilter,
    magnitudes_to_counts,
)
from reelshelf.llm.frames import with_computed_columns, compute_sum, temp_column_name
from reelshelf.llm.words import TokenizedTexts, combine_hashes
from reelshelf.llm.workers import large_row_parquet_conf
from reelshelf.operators.combine import union_by_name
from reelshelf.session import freeing_shuffles
from reelshelf.sources.workspace import PersistFn, materialize, scratch

# Additive smoothing constant for the baseline, a unigram model with exact counts.
BASE_PRIOR = 0.1

_BOUNDARY_HASH = np.uint64(0xA0761D6478BD642F)
# Unigram keys are odd. Higher-order counts are approximate anyway, so 48 bits are enough for their keys.
_IS_UNIGRAM_EXPR = "key & 1 = 1"
_HIGH_48_BITS = np.uint64(0xFFFFFFFFFFFF0000)
_BYTES_PER_TOKEN = 6
_SCORE_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, uncommon array<long>"
)


@dataclass(frozen=True)
class NgramSettings:
    """Counting and smoothing parameters. The two size limits only affect how counts are distributed to tasks."""

    order: int = 3
    # Rarer n-grams are treated as unseen, so a training text's score is not inflated by its own unique phrases.
    min_count: int = 2
    # A context's weight is at most ``context_weight``, and reaches half of that at ``half_weight_count`` occurrences.
    context_weight: float = 0.4
    half_weight_count: float = 100
    # Broadcast limits. Above them, the filter is probed slice by slice and exact counts of rarer tokens are joined in.
    max_filter_bytes: int = 128 << 20
    max_broadcast_tokens: int = 1_000_000


class _Ngrams:
    """N-gram keys for a batch of texts. Each text starts with a boundary token that is used only as context.

    ``keys[n - 1, i]`` is the hash of the ``n`` tokens ending at position ``i``, or 0 if fewer are available.
    """

    def __init__(self, texts: pa.Array, order: int):
        words = TokenizedTexts(texts, fold_case=True)
        tokens = np.insert(
            words.hashes, np.repeat(words.offsets, 2)[1:-1], _BOUNDARY_HASH
        )
        positions = concat_ranges(0, words.counts + 2)
        self.offsets = lengths_to_offsets(words.counts + 2)
        self.is_token = positions > 0
        keys, hashes = [tokens | 1], tokens
        for context_length in range(1, order):
            hashes = splitmix64(combine_hashes(np.roll(hashes, 1), tokens))
            keys.append((hashes & _HIGH_48_BITS) * (positions >= context_length))
        self.keys = np.stack(keys)

    def occurrences(self) -> np.ndarray:
        return self.keys[(self.keys != 0) & self.is_token]

    def magnitudes(
        self,
        unigram_magnitudes: np.ndarray,
        probe: Callable[[int, np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Return the count magnitudes for every n-gram order.

        An n-gram cannot be more frequent than its prefix or suffix. ``probe`` receives a row index into ``keys``
        and that upper bound.
        """
        by_order = [unigram_magnitudes]
        for row, keys in enumerate(self.keys[1:], 1):
            by_order.append(
                probe(
                    row,
                    np.minimum(by_order[-1], np.roll(by_order[-1], 1)) * (keys != 0),
                )
            )
        return np.stack(by_order)


@dataclass(frozen=True)
class _Scorer:
    """Broadcast model state: the Bloom filter, if small enough, and the exact counts of frequent tokens."""

    settings: NgramSettings
    n_tokens: int
    n_distinct: int
    filter: LogFrequencyFilter | None
    common_keys: np.ndarray
    common_counts: np.ndarray

    def _probed(self, ngrams: _Ngrams, tokens: pa.DictionaryArray) -> np.ndarray:
        unigram_magnitudes = self.filter.magnitudes(tokens.dictionary.to_numpy())[
            tokens.indices.to_numpy()
        ]
        return ngrams.magnitudes(
            unigram_magnitudes,
            lambda row, upper_bound: self.filter.magnitudes(
                ngrams.keys[row], upper_bound
            ),
        )

    @staticmethod
    def _answered(ngrams: _Ngrams, answers: bytes) -> np.ndarray:
        """Decode magnitudes from ``answers``, which has one byte per distinct key, sorted by n-gram order and key."""
        remaining = np.frombuffer(answers, np.uint8)
        by_order = []
        for keys in ngrams.keys:
            unique_keys, inverse = np.unique(keys, return_inverse=True)
            by_order.append(remaining[inverse])
            remaining = remaining[len(unique_keys) :]
        return ngrams.magnitudes(
            by_order[0], lambda row, upper_bound: np.minimum(by_order[row], upper_bound)
        )

    def _probabilities(self, counts: np.ndarray) -> np.ndarray:
        probabilities = (counts[0] + 1) / (self.n_tokens + self.n_distinct + 1)
        for lower_order_counts, ngram_counts in zip(counts, counts[1:]):
            context_counts = np.roll(lower_order_counts, 1)
            weight = (
                self.settings.context_weight
                * context_counts
                / (context_counts + self.settings.half_weight_count)
            )
            probabilities += weight * (
                np.minimum(ngram_counts / np.maximum(context_counts, 1), 1)
                - probabilities
            )
        return probabilities

    def score(self, texts: pa.Array, answers: bytes | None = None) -> dict:
        """Score each text. The baseline treats ``uncommon`` tokens as unseen until their counts are joined in."""
        ngrams = _Ngrams(texts, self.settings.order)
        tokens = pa.array(ngrams.keys[0]).dictionary_encode()
        magnitudes = (
            self._probed(ngrams, tokens)
            if answers is None
            else self._answered(ngrams, answers)
        )

        is_common, common_indices = find(
            self.common_keys, tokens.dictionary.to_numpy().view(np.int64)
        )
        counts = np.zeros(len(is_common))
        counts[is_common] = self.common_counts[common_indices]
        counts = counts[tokens.indices.to_numpy()]
        base_probabilities = (counts + BASE_PRIOR) / (
            self.n_tokens + BASE_PRIOR * (self.n_distinct + 1)
        )
        is_uncommon = (counts == 0) & ngrams.is_token
        n_tokens = np.diff(ngrams.offsets) - 1
        n_uncommon = row_sums(is_uncommon, ngrams.offsets)

        def sum_log_probabilities(probabilities: np.ndarray) -> np.ndarray:
            return row_sums(
                np.log10(probabilities) * ngrams.is_token, ngrams.offsets, np.float64
            )

        return {
            "n_tokens": n_tokens,
            "n_known": n_tokens - n_uncommon,
            "base_score": sum_log_probabilities(base_probabilities),
            "score": sum_log_probabilities(
                self._probabilities(magnitudes_to_counts(magnitudes))
            ),
            "uncommon": to_list_array(
                ngrams.keys[0][is_uncommon].view(np.int64),
                lengths_to_offsets(n_uncommon),
            ),
        }


class NgramModel:
    """N-gram counts of a corpus, stored as a table and as a Bloom filter. Null texts are treated as empty."""

    def __init__(
        self,
        docs: DataFrame,
        settings: NgramSettings = NgramSettings(),
        keep: PersistFn = materialize,
    ):
        """Count n-grams in the full ``text`` of every row, including duplicate rows. ``keep`` persists the counts."""
        texts = docs.select("text")
        estimated_keys = settings.order * compute_sum(
            texts, f"1 + coalesce(octet_length(text), 0) / {_BYTES_PER_TOKEN}"
        )
        key_counts = packed.count_keys(
            texts,
            lambda batch: _Ngrams(batch[0], settings.order).occurrences(),
            estimated_keys,
            lambda keys, counts: (counts >= settings.min_count) | (keys & 1 == 1),
        )
        with freeing_shuffles(docs.sparkSession):
            counts = keep(key_counts)
        histogram = counts.groupBy(
            *aliased_columns(is_token=_IS_UNIGRAM_EXPR, magnitude=MAGNITUDE_EXPR)
        ).agg(F.count("*"), F.sum("count"))
        ngrams_by_magnitude = Counter()
        tokens_by_magnitude = Counter()
        self.n_tokens = 0
        for is_token, magnitude, n_distinct, n_occurrences in histogram.collect():
            ngrams_by_magnitude[magnitude] += n_distinct
            tokens_by_magnitude[magnitude] += n_distinct * is_token
            self.n_tokens += n_occurrences * is_token

        def count_common_tokens(min_magnitude: int) -> int:
            return sum(
                n
                for magnitude, n in tokens_by_magnitude.items()
                if magnitude >= min_magnitude
            )

        pruned_counts = counts.filter(f"count >= {settings.min_count}")
        min_magnitude = settings.min_count.bit_length()
        n_entries = sum(
            n * max(magnitude - min_magnitude + 1, 0)
            for magnitude, n in ngrams_by_magnitude.items()
        )
        self._slices = StoredFilter.build(pruned_counts, min_magnitude, n_entries, keep)
        self.filter = (
            self._slices.load()
            if n_entries * BYTES_PER_ENTRY <= settings.max_filter_bytes
            else None
        )

        min_common_count = (
            1
            << next(
                m
                for m in count(1)
                if count_common_tokens(m) <= settings.max_broadcast_tokens
            )
            - 1
        )
        self._rare_tokens = (
            counts.filter(f"{_IS_UNIGRAM_EXPR} AND count < {min_common_count}")
            if min_common_count > 1
            else None
        )
        common_tokens = (
            counts.filter(f"{_IS_UNIGRAM_EXPR} AND count >= {min_common_count}")
            .toArrow()
            .sort_by("key")
        )
        self._scorer = _Scorer(
            settings,
            self.n_tokens,
            tokens_by_magnitude.total(),
            self.filter,
            common_tokens["key"].to_numpy(),
            common_tokens["count"].to_numpy(),
        )

    def _ask_slices(self, blocks: DataFrame, row: int) -> DataFrame:
        """Look up each persisted block's n-grams of order ``row + 1`` in the filter slices."""
        n_slices = self._slices.n_slices

        def build_requests(rows: pa.Array) -> dict:
            sorted_keys = (
                np.sort(_Ngrams(block.values.field("text"), row + 1).keys[row])
                for block in rows
            )
            return {
                "questions": [
                    bloom.build_lookup_requests(keys[is_run_start(keys)], n_slices)
                    for keys in sorted_keys
                ]
            }

        requests = with_computed_columns(
            blocks,
            ["rows"],
            build_requests,
            "questions array<struct<slice long, keys binary>>",
        )
        return self._slices.answer(
            requests.selectExpr("block", "inline(questions)")
        ).withColumn("row", lit(row))

    def _score_at_slices(
        self, rows: DataFrame, scorer: Broadcast, keep: PersistFn
    ) -> DataFrame:
        """Score against the partitioned filter. Each block is persisted as one row to stay aligned with its lookups."""

        def pack_blocks(batches: Batches) -> Batches:
            for block in split_batches(batches):
                yield pa.record_batch(
                    {
                        "rows": to_list_array(
                            block.to_struct_array(), np.array([0, block.num_rows])
                        )
                    }
                )

        def score_blocks(row_blocks: pa.Array, answers: pa.Array) -> dict:
            block_scores = (
                scorer.value.score(block.values.field("text"), response.as_py())
                for block, response in zip(row_blocks, answers)
            )
            flat_scores = pa.concat_batches(
                list(map(pa.record_batch, block_scores))
            ).to_struct_array()
            return {
                "scores": to_list_array(
                    flat_scores,
                    lengths_to_offsets(row_blocks.value_lengths().to_numpy()),
                )
            }

        blocks = rows.mapInArrow(
            pack_blocks, StructType().add("rows", ArrayType(rows.schema))
        )
        with large_row_parquet_conf(rows.sparkSession):
            blocks = keep(blocks.withColumn("block", monotonically_increasing_id()))
            responses = union_by_name(
                keep(self._ask_slices(blocks, row))
                for row in range(self._scorer.settings.order)
            )
        response_aggs = aliased_columns(
            answers="listagg(magnitudes) WITHIN GROUP (ORDER BY row, slice)"
        )
        with_responses = blocks.join(
            responses.groupBy("block").agg(*response_aggs), "block"
        )
        scored = with_computed_columns(
            with_responses,
            ["rows", "answers"],
            score_blocks,
            f"scores array<struct<{_SCORE_SCHEMA}>>",
        )
        return scored.selectExpr("inline(arrays_zip(rows, scores))").select(
            "rows.*", "scores.*"
        )

    def _count_rare_tokens(self, scored: DataFrame, keep: PersistFn) -> DataFrame:
        """Correct the baseline for tokens that were seen in training but not broadcast."""
        scored = keep(scored.withColumn("row_no", monotonically_increasing_id()))
        rare_matches = scored.selectExpr("row_no", "explode(uncommon) AS key").join(
            self._rare_tokens, "key"
        )
        corrections = rare_matches.groupBy("row_no").agg(
            *aliased_columns(
                n_seen="count(*)", gain=f"sum(log10(1 + count / {BASE_PRIOR}D))"
            )
        )
        corrected_cols = {
            "n_known": expr("n_known + nvl(n_seen, 0)"),
            "base_score": expr("base_score + nvl(gain, 0)"),
        }
        return scored.join(corrections, "row_no", "left").withColumns(corrected_cols)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row of ``docs`` (``doc_id, text``), replacing ``text`` with these columns:

        - ``n_tokens`` and ``n_known``: total tokens and those seen in training. A null text has only the end token.
        - ``base_score``: log10 probability of the whole text under the exact unigram baseline.
        - ``score``: log10 probability under the n-gram model. Both scores are 0 if the training set was empty.

        Rows are scored independently, so null and duplicate ids are allowed. Existing columns with these names are
        overwritten, and all others pass through.
        """
        score_cols = ["n_tokens", "n_known", "base_score", "score"]
        docs = docs.drop(*score_cols)
        internal_names = {
            name: (
                name.lower()
                if name.lower() in ("doc_id", "text")
                else temp_column_name()
            )
            for name in docs.columns
        }
        rows = docs.toDF(*internal_names.values())
        scorer = docs.sparkSession.sparkContext.broadcast(self._scorer)
        try:
            with scratch(docs.sparkSession) as keep, freeing_shuffles(
                docs.sparkSession
            ):
                if self.filter is None:
                    scored = self._score_at_slices(rows, scorer, keep).drop("text")
                else:
                    scored = with_computed_columns(
                        rows,
                        ["text"],
                        lambda texts: scorer.value.score(texts),
                        _SCORE_SCHEMA,
                    ).drop("text")
                if self._rare_tokens is not None:
                    scored = self._count_rare_tokens(scored, keep)
                passthrough_cols = [
                    col(internal).alias(name)
                    for name, internal in internal_names.items()
                    if internal != "text"
                ]
                return materialize(scored.select(*passthrough_cols, *score_cols))
        finally:
            scorer.destroy()
