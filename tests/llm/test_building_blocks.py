import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import count, spark_partition_id

from reelshelf.llm import arrays, frames, packed, sieve, storage
from reelshelf.llm.words import ALPHANUMERIC_OR_PUNCTUATION, TokenizedTexts
from tests.catalogs import sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    words_of,
)

fast_settings = hypothesis_settings(
    max_examples=60, deadline=None, database=None, derandomize=True
)


@fast_settings
@given(st.lists(st.none() | st.text("aB \n\0é🎬", max_size=40)))
def test_tokenization_matches_reference_and_hashes_identify_words(texts):
    texts = [*texts, *EDGE_CASE_TEXTS]
    words = TokenizedTexts(
        pa.array(["sliced off", *texts], pa.string())[1:], fold_case=True
    )
    expected = [word for text in texts for word in words_of(text)]
    assert words.spellings().to_pylist() == expected
    assert list(words.counts) == [len(words_of(text)) for text in texts]
    assert (
        len(set(words.hashes))
        == len(set(expected))
        == len(set(zip(words.hashes, expected)))
    )


def test_distinct_long_words_have_distinct_hashes():
    chunks = "abcdefgh", "ijklmnop", "qrstuvwx"
    words = [
        "".join(chunks[n] for n in order)
        for order in ((0, 1, 2), (0, 2, 1), (1, 0, 2), (0, 1, 1), (0, 1))
    ]
    assert len(set(TokenizedTexts(pa.array(words)).hashes)) == len(words)


def test_punctuation_can_be_tokenized_separately():
    words = TokenizedTexts(pa.array(["So,it... ends!"]), ALPHANUMERIC_OR_PUNCTUATION)
    assert words.spellings().to_pylist() == b"So , it ... ends !".split()


def test_shingles_do_not_cross_text_boundaries():
    hashes, offsets = TokenizedTexts(
        pa.array(["a b c d", None, "b c", "b c d"])
    ).shingles(3, whole_if_shorter=True)
    assert list(offsets) == [0, 2, 2, 3, 4]
    assert hashes[1] == hashes[3] and len(set(hashes)) == 3


def test_groups_are_never_split_across_batches():
    keys = np.sort(np.random.default_rng(1).integers(0, 9, 200))
    batches = list(
        arrays.rebatch_by_group(pa.table({"key": keys}).to_batches(7), ["key"])
    )
    assert [key for batch in batches for key in batch["key"].to_pylist()] == list(keys)
    assert sum(len(batch["key"].unique()) for batch in batches) == 9 > 1 < len(batches)


def hot_keys(block: pa.RecordBatch) -> np.ndarray:
    """Return skewed keys: a third of the ids share one hot key, and some of the rest share a key in pairs."""
    ids = block["id"].to_numpy()
    return arrays.splitmix64(np.where(ids % 3 == 0, 0, ids // 2)).view(np.int64)


def test_packed_records_count_keys_and_find_duplicates_without_skew(spark):
    df = spark.range(30_000, numPartitions=7)
    dtype = np.dtype([("key", "i8"), ("id", "i8")])
    keys = hot_keys(pa.record_batch({"id": np.arange(30_000)})).tolist()
    counts = Counter(keys)
    counts_df = packed.count_keys(df, hot_keys, 30_000, lambda _, n: n > 1)
    assert dict(sorted_tuples(counts_df)) == {
        key: n for key, n in counts.items() if n > 1
    }

    duplicates_df = packed.find_duplicate_key_records(
        df, lambda b: packed.records(dtype, key=hot_keys(b), id=b["id"]), dtype, 30_000
    )
    duplicates = duplicates_df.select("id", spark_partition_id()).collect()
    assert sorted(n for n, _ in duplicates) == [
        n for n, key in enumerate(keys) if counts[key] > 1
    ]
    assert max(
        Counter(partition_id for _, partition_id in duplicates).values()
    ) < 0.2 * len(duplicates)


def test_large_lookup_join_avoids_hot_key_skew(spark, as_on_a_large_corpus, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(9_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, nullif(id div 2, 5)) AS key", "id"
    )
    lookup_df = df.groupBy("key").agg(count("*").alias("size")).filter("size > 1")
    joined = frames.join_lookup_table(df, lookup_df, "key")
    assert sorted_tuples(joined) == sorted_tuples(df.join(lookup_df, "key", "left"))
    assert (
        max(Counter(joined.select(spark_partition_id()).collect()).values())
        < 0.2 * 9_000
    )


def test_bloom_filter_has_no_false_negatives_and_bounds_false_positives_and_size(
    spark, monkeypatch
):
    df = spark.range(100_000)
    ids_df = spark.range(0, 100_000, 10).selectExpr("int(id) AS id")
    for n_words, max_false_positive_rate in ((sieve.MAX_WORDS, 0.02), (625, 0.2)):
        monkeypatch.setattr(sieve, "MAX_WORDS", n_words)
        bloom_filter = sieve.IdBloomFilter(ids_df, "id", 10_000)
        passed, rejected = (
            {n for (n,) in filter_fn(df, "id").collect()}
            for filter_fn in (bloom_filter.passed, bloom_filter.stopped)
        )
        assert (
            passed >= set(range(0, 100_000, 10))
            and len(passed) < 10_000 + max_false_positive_rate * 90_000
        )
        assert (
            rejected == set(range(100_000)) - passed
            and bloom_filter.words.count() <= n_words
        )


@pytest.mark.parametrize("n_words", [0, 8, 1_000])
def test_broadcast_bloom_filter_and_shuffle_joins_return_same_rows(
    spark, monkeypatch, n_words
):
    rows = [
        *(f"text {n}" for n in range(300)),
        (None, "a"),
        (None, None),
        (3, "text 3"),
        (3, "b"),
        (6, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "note", "word_no", "bits")
    annotations = (
        frames.with_document_key(docs)
        .filter("doc_id % 3 = 0 AND text != 'b' OR variant < 0")
        .distinct()
    )
    annotations = annotations.withColumnRenamed("text", "note")

    def run_joins() -> list:
        joined = [
            frames.join_documents(docs, annotations, how)
            for how in ("left", "left_semi", "left_anti")
        ]
        return [
            sorted_tuples(result)
            for result in (
                *joined,
                frames.prefiltered_join(frames.with_document_key(docs), annotations),
            )
        ]

    broadcast_results = run_joins()
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 4)
    monkeypatch.setattr(sieve, "MAX_WORDS", n_words)
    assert run_joins() == broadcast_results


def test_failed_write_hides_partial_files_and_rejects_directory_reuse(spark, tmp_path):
    def encode(block: pa.RecordBatch):
        for row_id in block["id"].to_pylist():
            if row_id == 77:
                raise OSError("executor lost")
            yield row_id, [random.randbytes(9)]

    with pytest.raises(Exception, match="executor lost"):
        storage.write_files(
            spark.range(100, numPartitions=1),
            encode,
            str(tmp_path / "out"),
            ".bin",
            file_bytes=100,
        )
    assert (
        list((tmp_path / "out").iterdir())
        and storage.list_files(spark, str(tmp_path / "out")).isEmpty()
    )
    with pytest.raises(FileExistsError):
        storage.write_files(spark.range(1), encode, str(tmp_path / "out"), ".bin")
