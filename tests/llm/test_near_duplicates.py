import random

import numpy as np
import pyarrow as pa

from reelshelf.llm import jobs, linking
from reelshelf.llm.arrays import unpack_matrix
from reelshelf.llm.definitions import read_sql_query
from reelshelf.llm.near_duplicates import (
    MinHash,
    drop_near_duplicates,
    label_near_duplicates,
)
from tests.catalogs import sorted_tuples
from tests.comparing import assert_matches_sql, connect
from tests.failures import simulate_executor_loss
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    jaccard,
    random_text,
    build_shingles,
    words_of,
)


def test_odd_sketches_estimate_high_similarity_within_standard_error():
    rng, minhash = random.Random(1), MinHash()
    texts = [random_text(rng, 184).split() for _ in range(500)]
    # Each pair shares 144 of 180 shingles.
    sides = [
        pa.array([" ".join(words[word_slice]) for words in texts])
        for word_slice in (slice(None, -18), slice(18, None))
    ]
    errors = (
        minhash.estimate(
            *(unpack_matrix(minhash.fingerprints(side)["sketch"]) for side in sides)
        )
        - 0.8
    )
    assert (
        abs(errors.mean()) < 0.005
        and 0.85 < errors.std() / minhash.standard_error < 1.15
    )
    bands = [unpack_matrix(minhash.fingerprints(side)["buckets"]) for side in sides]
    assert abs(np.mean(bands[0] == bands[1]) - 0.8**minhash.band_rows) < 0.015


def test_groups_match_brute_force_pairwise_comparison(spark, at_either_size):
    rng = random.Random(2)
    hot_text = random_text(rng, 120)
    edit_chain = [random_text(rng, 100)]
    boundary_words = random_text(rng, 104).split()
    for _ in range(30):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    hot_variant = replace_random_words(rng, hot_text, 5)
    texts = [
        *(replace_random_words(rng, hot_text, rng.randrange(6)) for _ in range(80)),
        *(replace_random_words(rng, hot_variant, 1) for _ in range(25)),
    ]
    texts += [
        *edit_chain,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(" ".join(boundary_words[:n]) for n in (104, 84, 67)),
        random_text(rng, 30_000),
    ]
    texts.append(replace_random_words(rng, texts[-1], 100))
    rng.shuffle(texts)
    shingle_sets = [
        build_shingles(words, min(len(words), 5)) if words else set()
        for words in map(words_of, texts)
    ]
    component_ids = corpora.find_connected_components(
        len(texts), lambda a, b: jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    )
    labelled_df = label_near_duplicates(documents(spark, texts))
    simulate_executor_loss(spark)
    assert sorted_tuples(labelled_df) == [
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n)
        for n in range(len(texts))
    ]


def test_pages_sharing_only_a_template_avoid_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(linking, "CELL_ROWS", 64)
    rng = random.Random(4)
    n_comparisons = spark.sparkContext.accumulator(0)

    class CountingMinHash(MinHash):
        def _exact_test(self, texts):
            is_similar = super()._exact_test(texts)
            return lambda a, b: n_comparisons.add(len(a)) or is_similar(a, b)

    template = random_text(rng, 200)
    pages = [f"{template} {random_text(rng, 40)}" for _ in range(1_000)]
    pages += [f"{page} {random_text(rng, 9)}" for page in pages[:20]]
    labelled_df = label_near_duplicates(documents(spark, pages), CountingMinHash())
    assert sorted_tuples(labelled_df, "doc_id", "component_id") == [
        (n, n % 1_000) for n in range(len(pages))
    ]
    assert n_comparisons.value < 40 * len(pages)


def test_large_near_duplicate_group_needs_few_comparisons_per_document(spark):
    rng = random.Random(3)
    n_comparisons = spark.sparkContext.accumulator(0)

    class CountingMinHash(MinHash):
        def _exact_test(self, texts):
            is_similar = super()._exact_test(texts)
            return lambda a, b: n_comparisons.add(len(a)) or is_similar(a, b)

    original = random_text(rng, 150)
    docs = documents(
        spark, [replace_random_words(rng, original, 1) for _ in range(3_000)]
    )
    assert sorted_tuples(
        label_near_duplicates(docs, CountingMinHash()).select("component_id").distinct()
    ) == [(0,)]
    assert n_comparisons.value < 2 * 3_000


def test_job_matches_reference_sql_on_sample_and_empty_input(
    spark, small_dir, tmp_path
):
    for data_dir in (
        small_dir,
        corpora.write_tables(tmp_path, documents=documents(spark, [])),
    ):
        groups_df = jobs.near_duplicate_groups(spark, data_dir)
        assert_matches_sql(
            groups_df, connect(data_dir), read_sql_query("near_duplicate_groups")
        )


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (None, "a"),
        (None, "b"),
        (1, "A"),
        (1, "A"),
        (2, " a"),
        (2, "c"),
        (3, None),
        (3, None),
        (4, None),
    ]
    docs = corpora.with_conflicting_columns(
        documents(spark, rows), "kept", "component_id", "leads"
    )
    assert [
        row[1]
        for row in sorted_tuples(label_near_duplicates(docs), "doc_id", "component_id")
    ] == [None, 1, 1, 1, 1, 2, 3, 3, 4]
    deduplicated_df = drop_near_duplicates(docs)
    corpora.assert_columns_preserved(deduplicated_df, docs)
    assert sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (None, "b"),
        (1, "A"),
        (2, "c"),
        (3, None),
        (4, None),
    ]
