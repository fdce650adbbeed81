"""Tests for quality filtering. The low-quality texts defined here are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from reelshelf.llm import jobs
from reelshelf.llm.definitions import read_sql_query
from reelshelf.llm.quality import LikelihoodRatio, drop_low_quality, evaluate_quality
from tests.catalogs import create_df, sorted_tuples
from tests.comparing import assert_matches_sql, connect
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def test_quality_metrics_match_reference_sql(spark, small_dir, tmp_path):
    rng = random.Random(1)
    texts = [
        "".join(
            rng.choices(["a ", "A ", "é\n", "b\t", "\n", "|"], k=rng.randrange(160))
        )
        for _ in range(80)
    ]
    repeated_prefix = f"{random_text(rng, 25)} " * 2
    texts += [
        *EDGE_CASE_TEXTS,
        random_text(rng, 49),
        random_text(rng, 50),
        repeated_prefix + random_text(rng, 50),
        repeated_prefix + random_text(rng, 49),
        "a b " * 50_000,
    ]
    docs = documents(spark, [*texts, (None, "a"), (7, "b"), (7, "b")])
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(1, 1, 0), (1, 1, 0), (2, 1, None), (3, None, 0), (None, 1, 0)],
    )
    for data_dir in (
        corpora.write_tables(tmp_path, documents=docs, labels=labels_df),
        small_dir,
    ):
        result = jobs.quality_verdicts(spark, data_dir)
        assert_matches_sql(
            result.drop("kept", "score"),
            connect(data_dir),
            read_sql_query("text_measures"),
        )
        assert result.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_scores_match_hand_computed_values(spark):
    # Trusted n-grams: a, a, "a a". The raw corpus adds b, !, "b !" and is twice as large, so its counts are halved.
    model = LikelihoodRatio.fit(
        documents(spark, ["a a"]), documents(spark, ["a a", "b!"]), prior=1
    )
    a_score, a_a_score, raw_only_score = np.log([3 / 2, 2 / 1.5, 1 / 1.5])
    scores = model.scores(pa.array(["a a", "b!", "a b", "unseen", None]))
    assert scores == pytest.approx(
        [
            (2 * a_score + a_a_score) / 3,
            raw_only_score,
            (a_score + raw_only_score) / 3,
            0,
            0,
        ]
    )


def test_classifies_documents_with_held_out_labels_correctly(spark, medium_dir):
    docs = jobs.read_text_table(spark, medium_dir, "documents", "doc_id", "text")
    labelled_df = docs.join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id"
    )
    model = LikelihoodRatio.fit(
        labelled_df.filter("quality = 1 AND doc_id % 2 = 0"), docs
    )
    predictions = sorted_tuples(
        evaluate_quality(labelled_df.filter("doc_id % 2 = 1"), model).filter(
            "NOT base_failed"
        ),
        "quality",
        "kept",
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    predicted == quality
                    for label, predicted in predictions
                    if label == quality
                ]
            )
            >= 0.95
        )


def test_extra_columns_are_preserved_and_threshold_is_inclusive(spark):
    docs = corpora.with_conflicting_columns(
        documents(spark, [random_text(random.Random(2), 60), "short", None]),
        "kept",
        "score",
    )
    neutral_model = LikelihoodRatio.fit(docs.limit(0), docs)
    corpora.assert_columns_preserved(
        evaluate_quality(docs, neutral_model), docs, "kept", "score"
    )
    assert sorted_tuples(
        drop_low_quality(docs, neutral_model, threshold=0)
    ) == sorted_tuples(docs.filter("doc_id = 0"))


def test_empty_tables(spark, tmp_path):
    data_dir = corpora.write_tables(
        tmp_path,
        documents=documents(spark, []),
        labels=create_df(spark, LABELS_SCHEMA, []),
    )
    assert jobs.quality_verdicts(spark, data_dir).isEmpty()
