"""Score and filter documents by their likelihood under a trusted corpus relative to the raw corpus.

Both corpora are modeled as multinomials over hashed unigrams and bigrams of words and punctuation runs (Xie et al.
2023). A document's score is its mean log-likelihood ratio per feature. Filtering uses a fixed threshold rather than
random sampling. Two heuristic filters, on length and on repetition, apply first.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from reelshelf.llm.arrays import (
    Batches,
    split_batches,
    concat_ranges,
    is_duplicate_in_row,
    row_sums,
    scale,
)
from reelshelf.llm.frames import with_computed_columns, apply_preserving_columns
from reelshelf.llm.words import (
    ALPHANUMERIC_OR_PUNCTUATION,
    TokenizedTexts,
    build_byte_class_table,
)

N_BUCKETS = 1 << 16
# Per feature, a passing text is at least about 75% as likely under the trusted corpus as under the raw one.
DEFAULT_THRESHOLD = -0.3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Skip UTF-8 continuation bytes so that each character is counted once.
_WORD_CHARACTERS = build_byte_class_table(rb"[^\x20\x09-\x0D\x80-\xBF]")
_SYMBOLS = build_byte_class_table(rb"[#*$%&|<>]")
_REPEAT_NGRAM_SIZE = 3


def _hash_features(
    texts: pa.Array, n_buckets: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return ``(buckets, offsets)`` for the texts' unigrams and for their bigrams. Hashing is case-sensitive."""
    tokens = TokenizedTexts(texts, ALPHANUMERIC_OR_PUNCTUATION)
    bigrams, bigram_offsets = tokens.shingles(2)
    return [
        (scale(tokens.hashes, n_buckets), tokens.offsets),
        (scale(bigrams, n_buckets), bigram_offsets),
    ]


def count_features(docs: DataFrame, n_buckets: int = N_BUCKETS) -> np.ndarray:
    """Count the features in each hash bucket across all texts."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(n_buckets, np.int64)
        for batch in split_batches(batches):
            for buckets, _ in _hash_features(batch[0], n_buckets):
                counts += np.bincount(buckets, minlength=n_buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    bucket_totals = (
        docs.select("text")
        .mapInArrow(count_partition, "bucket long, n long")
        .groupBy("bucket")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(n_buckets, np.int64)
    counts[bucket_totals[0].to_numpy()] = bucket_totals[1].to_numpy()
    return counts


@dataclass(frozen=True)
class LikelihoodRatio:
    """Quality model holding the natural log of each bucket's trusted-to-raw probability ratio."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        trusted: DataFrame,
        raw: DataFrame,
        n_buckets: int = N_BUCKETS,
        prior: float = 5,
    ) -> "LikelihoodRatio":
        """Fit the model from the feature counts of the ``text`` column of both corpora.

        Raw counts are scaled to the trusted total, then ``prior`` is added to every bucket of both (additive
        smoothing) so that sparse buckets carry little weight. With no trusted text, every ratio is 1 and every score 0.
        """
        trusted_counts = count_features(trusted, n_buckets)
        raw_counts = count_features(raw, n_buckets)
        expected_counts = (
            raw_counts * (trusted_counts.sum() / raw_counts.sum())
            if raw_counts.any()
            else trusted_counts
        )
        return cls(np.log(trusted_counts + prior) - np.log(expected_counts + prior))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the mean log ratio of each text's features, or 0 for a text with no features."""
        features = _hash_features(texts, len(self.log_ratios))
        sums = sum(
            row_sums(self.log_ratios[buckets], offsets, np.float64)
            for buckets, offsets in features
        )
        return sums / np.maximum(sum(np.diff(offsets) for _, offsets in features), 1)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    ngrams, offsets = words.shingles(_REPEAT_NGRAM_SIZE)
    is_duplicate = is_duplicate_in_row(ngrams, offsets)
    in_repeated_ngram = np.zeros(len(words.starts), bool)
    in_repeated_ngram[
        concat_ranges(words.offsets[:-1], np.diff(offsets))[is_duplicate, None]
        + np.arange(_REPEAT_NGRAM_SIZE)
    ] = True
    return row_sums(in_repeated_ngram, words.offsets)


def evaluate_quality(
    docs: DataFrame, model: LikelihoodRatio, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add quality metrics and pass/fail flags computed over each row's full ``text``. Words are runs of non-whitespace.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, characters in words, and symbols in ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    - ``base_failed``: the text has fewer than 50 words, or over half of them are repeated.
    - ``score``: the model's score.
    - ``kept``: not ``base_failed``, and ``score`` is at least ``threshold``.

    A null text has no words, scores 0 and fails. Rows are evaluated independently, so ids and duplicate rows have no
    effect. Existing columns with these names are overwritten, and all others pass through.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def compute_metrics(texts: pa.Array) -> dict:
        words = TokenizedTexts(texts)
        return {
            "n_words": words.counts,
            "word_chars": words.count_bytes(_WORD_CHARACTERS),
            "n_symbols": words.count_bytes(_SYMBOLS),
            "n_dup_lines": [
                _count_duplicate_lines(words.data[start:end])
                for start, end in pairwise(words.text_offsets)
            ],
            "n_repeat_words": _count_repeated_words(words),
            "score": broadcast_model.value.scores(texts),
        }

    metrics_schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, score double"
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    flag_cols = {
        "base_failed": base_failed,
        "kept": ~base_failed & (col("score") >= threshold),
    }
    return with_computed_columns(
        docs, ["text"], compute_metrics, metrics_schema
    ).withColumns(flag_cols)


def drop_low_quality(
    docs: DataFrame, model: LikelihoodRatio, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their original columns unchanged."""
    return apply_preserving_columns(
        docs, lambda df: evaluate_quality(df, model, threshold).filter("kept")
    )
