import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reelshelf.llm import bloom, jobs, language_model
from reelshelf.llm.arrays import splitmix64
from reelshelf.llm.bloom import StoredFilter, counts_to_magnitudes
from reelshelf.llm.definitions import read_sql_query
from reelshelf.llm.language_model import NgramModel, NgramSettings
from tests.catalogs import sorted_tuples
from tests.comparing import assert_matches_sql, assert_same_rows, connect
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, words_of


@pytest.mark.parametrize("slice_bytes", [bloom.SLICE_BYTES, 9_000])
def test_bloom_filter_never_underestimates_and_rarely_overestimates(
    spark, monkeypatch, slice_bytes
):
    monkeypatch.setattr(bloom, "SLICE_BYTES", slice_bytes)
    keys = splitmix64(np.arange(60_000))
    counts = np.append(np.random.default_rng(1).zipf(1.7, 29_999), 1 << 40)
    expected = np.append(counts_to_magnitudes(counts), np.zeros(30_000, int))
    expected[expected < 2] = 0
    counts_df = spark.createDataFrame(
        pa.table({"key": keys[:30_000].view(np.int64), "count": counts})
    )
    actual = (
        StoredFilter.build(counts_df, 2, int(np.maximum(expected - 1, 0).sum()))
        .load()
        .magnitudes(keys)
    )
    assert (actual >= expected).all() and (actual > expected).mean() < 0.01


def generate_markov_texts(rng: random.Random, n_texts: int) -> list[str]:
    """Generate texts from a Markov chain in which each word has three likely successors."""
    texts = []
    for _ in range(n_texts):
        word_ids = [0]
        while len(word_ids) < 40:
            word_ids.append(
                (7 * word_ids[-1] + rng.randrange(3)) % 50
                if rng.random() < 0.9
                else rng.randrange(900)
            )
        texts.append(" ".join(f"w{word_id}" for word_id in word_ids))
    return texts


def reference_scores(
    train_texts: list, texts: list, settings: NgramSettings
) -> list[tuple]:
    """Score texts with a reference implementation of the model that uses exact in-memory counts."""

    def extract_ngrams(text: str | None) -> list[list[tuple]]:
        tokens = [None, *words_of(text), None]
        ends = range(2, len(tokens) + 1)
        return [
            [
                tuple(tokens[end - n : end])
                for n in range(1, min(end, settings.order) + 1)
            ]
            for end in ends
        ]

    counts = Counter(
        gram for text in train_texts for grams in extract_ngrams(text) for gram in grams
    )
    unigram_counts = [n for gram, n in counts.items() if len(gram) == 1]

    def quantized_count(gram: tuple) -> float:
        return (
            0.75 * 2 ** counts[gram].bit_length() - 0.5
            if counts[gram] >= settings.min_count
            else 0
        )

    def probability(unigram: tuple, *higher_order_grams: tuple) -> float:
        p = (quantized_count(unigram) + 1) / (
            sum(unigram_counts) + len(unigram_counts) + 1
        )
        for gram in higher_order_grams:
            if context_count := quantized_count(gram[:-1]):
                weight = (
                    settings.context_weight
                    * context_count
                    / (context_count + settings.half_weight_count)
                )
                p = (1 - weight) * p + weight * quantized_count(gram) / context_count
        return p

    smoothed_total = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
    return [
        (
            len(per_token),
            sum(counts[grams[0]] > 0 for grams in per_token),
            math.fsum(
                math.log10((counts[grams[0]] + 0.1) / smoothed_total)
                for grams in per_token
            ),
            math.fsum(math.log10(probability(*grams)) for grams in per_token),
        )
        for per_token in map(extract_ngrams, texts)
    ]


@pytest.fixture
def without_false_answers(monkeypatch):
    """Oversize the Bloom filter so that false positives are negligible."""
    for module in (bloom, language_model):
        monkeypatch.setattr(module, "BYTES_PER_ENTRY", 200)


LIMITS = [
    {"max_filter_bytes": 60_000, "max_broadcast_tokens": 40},
    {"max_filter_bytes": 0},
]


@pytest.mark.parametrize("limits", [{}, {"order": 4, "min_count": 3}, *LIMITS])
def test_scores_match_reference_regardless_of_broadcast_limits(
    spark, without_false_answers, limits
):
    rng = random.Random(1)
    settings = NgramSettings(**limits)
    train_texts = [*generate_markov_texts(rng, 150), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    texts = [*train_texts[::4], *generate_markov_texts(rng, 30), "w1 w7 " * 20_000]
    model = NgramModel(documents(spark, train_texts), settings)
    scores = np.array(
        [row[1:] for row in sorted_tuples(model.score(documents(spark, texts)))]
    )
    assert scores == pytest.approx(
        np.array(reference_scores(train_texts, texts, settings))
    )
    assert (
        model.filter is None
        or model.filter.words.nbytes <= settings.max_filter_bytes + 600
    )


def test_broadcast_and_sliced_filters_give_identical_scores(spark, monkeypatch):
    monkeypatch.setattr(bloom, "SLICE_BYTES", 1_500)
    rng = random.Random(3)
    train_texts = generate_markov_texts(rng, 600)
    texts = [
        *generate_markov_texts(rng, 200),
        *(corpora.random_text(rng, 40) for _ in range(200)),
    ]
    models = [
        NgramModel(
            documents(spark, train_texts), NgramSettings(max_filter_bytes=max_bytes)
        )
        for max_bytes in (10**6, 2_000)
    ]
    broadcast, sliced = (
        sorted_tuples(model.score(documents(spark, texts))) for model in models
    )
    assert (
        len(models[0].filter.offsets) > 4
        and models[1].filter is None
        and broadcast == sliced
    )
    errors = (
        np.array(sliced)[:, -1]
        - np.array(reference_scores(train_texts, texts, NgramSettings()))[:, -1]
    )
    assert np.count_nonzero(abs(errors) > 1e-6) > 10 and abs(errors).mean() < 0.2


def test_unseen_fluent_texts_score_above_baseline_and_shuffled_texts(spark):
    rng = random.Random(2)
    fluent = generate_markov_texts(rng, 40)
    shuffled = [" ".join(rng.sample(text.split(), 40)) for text in fluent]
    model = NgramModel(documents(spark, generate_markov_texts(rng, 300)))
    rows = sorted(model.score(documents(spark, fluent + shuffled)).collect())
    assert all(
        fluent_row.score > max(fluent_row.base_score, shuffled_row.score)
        for fluent_row, shuffled_row in zip(rows, rows[40:])
    )


def test_job_excludes_held_out_documents_from_training(spark, small_dir):
    scores_df = jobs.language_model_scores(spark, small_dir)
    connection = connect(small_dir)
    held_out_ids = [
        row.doc_id
        for row in scores_df.collect()
        if zlib.crc32(str(row.doc_id).encode()) % 10 == 0
    ]
    connection.register("held_out_ids", pa.table({"doc_id": held_out_ids}))
    assert_matches_sql(
        scores_df.drop("score"), connection, read_sql_query("unigram_baseline")
    )
    assert (
        scores_df.filter("held_out")
        .selectExpr("sum(score) > sum(base_score)")
        .first()[0]
    )


def test_handles_null_and_duplicate_ids_and_conflicting_columns(
    spark, as_on_a_large_corpus
):
    rows = [(None, "a b a"), (1, "a b c"), (1, "a b c"), (1, "c c"), (None, None)]
    docs = corpora.with_conflicting_columns(
        documents(spark, rows), "score", "fetched", "uncommon", "row_no", "gain"
    )
    settings = NgramSettings(max_filter_bytes=0, max_broadcast_tokens=1)
    texts = [text for _, text in rows]
    scored_df = NgramModel(docs, settings).score(docs)
    corpora.assert_columns_preserved(scored_df, docs, "score")
    assert_same_rows(
        sorted_tuples(scored_df, "n_tokens", "n_known", "base_score", "score"),
        reference_scores(texts, texts, settings),
    )


def test_empty_tables(spark):
    model = NgramModel(documents(spark, []))
    assert model.score(documents(spark, [])).isEmpty()
    assert sorted_tuples(model.score(documents(spark, ["some words"]))) == [
        (0, 3, 0, 0.0, 0.0)
    ]
