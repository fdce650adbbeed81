import random
from itertools import groupby
from pathlib import Path

import numpy as np

from reelshelf.llm import linking, packed
from reelshelf.llm.arrays import splitmix64
from reelshelf.llm.fuzzy_lines import remove_duplicate_lines
from reelshelf.operators import waves
from reelshelf.operators.components import connected_groups
from reelshelf.sources.tables import TableFolder
from tests.catalogs import sorted_tuples
from tests.comparing import physical_plan
from tests.llm.corpora import documents, replace_random_words, random_text


def test_small_graphs_use_distributed_connected_components(spark, monkeypatch):
    edge_counts = []

    def connected_groups_spy(edges, keep):
        edge_counts.append(edges.count())
        return connected_groups(edges, keep)

    monkeypatch.setattr(linking, "connected_groups", connected_groups_spy)
    rng = random.Random(1)
    line = random_text(rng, 40)
    result = remove_duplicate_lines(
        documents(
            spark, [line, replace_random_words(rng, line, 1), random_text(rng, 40)]
        )
    )
    assert sorted_tuples(result, "doc_id", "removed_lines") == [
        (0, []),
        (1, [0]),
        (2, []),
    ]
    assert len(edge_counts) == 2 and all(edge_counts)


def test_identical_buckets_are_deduplicated_without_losing_members(spark):
    dtype = np.dtype([("key", "i8"), ("node", "i8")])

    def build_memberships(batch):
        """Give nodes 50 apart (in different partitions) five shared buckets, and every third node one more."""
        nodes = batch["id"].to_numpy()
        keys = np.concatenate(
            [*(5 * (nodes % 50) + n for n in range(5)), 999 + nodes * (nodes % 3 > 0)]
        )
        return packed.records(dtype, key=splitmix64(keys), node=np.tile(nodes, 6))

    duplicates_df = packed.find_duplicate_key_records(
        spark.range(90, numPartitions=4), build_memberships, dtype, 540, member="node"
    )
    buckets = [
        [node for _, node in group]
        for _, group in groupby(
            sorted_tuples(duplicates_df.distinct()), lambda row: row[0]
        )
    ]
    assert sorted(buckets) == sorted(
        [list(range(0, 90, 3)), *([n, n + 50] for n in range(40))]
    )


def test_sketches_are_stored_one_wave_at_a_time_without_losing_links(
    spark, monkeypatch
):
    rng = random.Random(2)
    original_links_within = linking._links_within
    stored_waves = []
    lines = [random_text(rng, 40) for _ in range(30)]
    docs = documents(
        spark,
        [
            *lines,
            *(replace_random_words(rng, line, 1) for line in lines),
            *(random_text(rng, 40) for _ in range(20)),
        ],
    )

    def links_within_spy(members, similarity, keep):
        assert not any(file.exists() for files, _ in stored_waves for file in files)
        stored_waves.append(
            (
                [Path(file.removeprefix("file:")) for file in members.inputFiles()],
                members.count(),
            )
        )
        return original_links_within(members, similarity, keep)

    def measure_wave_sizes() -> list[int]:
        stored_waves.clear()
        assert sorted_tuples(
            remove_duplicate_lines(docs).filter("text = ''"), "doc_id"
        ) == [(n,) for n in range(30, 60)]
        return [n_members for _, n_members in stored_waves[:-1]]

    monkeypatch.setattr(linking, "_links_within", links_within_spy)
    assert len(measure_wave_sizes()) == 1
    monkeypatch.setattr(linking, "count_waves", lambda *_: 3)
    sizes = measure_wave_sizes()
    assert len(sizes) == 3 and max(sizes) < 0.7 * sum(sizes)


def test_wave_count_scales_to_stay_within_size_limit():
    assert [waves.count_waves(n * 10**7, room=10**7) for n in (0, 1, 1.5, 36)] == [
        1,
        1,
        2,
        36,
    ]


def test_fetched_lines_are_grouped_with_a_single_shuffle(spark, settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(3)
    original_write = TableFolder.write
    plans = []

    def write_spy(folder, name, df, *args, **options):
        if {"node", "place", "text"} <= set(df.columns):
            plans.append(physical_plan(df))
        return original_write(folder, name, df, *args, **options)

    monkeypatch.setattr(TableFolder, "write", write_spy)
    line = random_text(rng, 40)
    result = remove_duplicate_lines(
        documents(spark, [line, replace_random_words(rng, line, 1)])
    )
    assert sorted_tuples(result, "doc_id", "removed_lines") == [(0, []), (1, [0])]
    assert [
        plan.partition("Generate inline")[0].count("Exchange hash") for plan in plans
    ] == [1]


def test_keys_that_collide_when_folded_to_32_bits_are_not_duplicates(spark, settings):
    settings({"spark.sql.shuffle.partitions": "1"})
    dtype = np.dtype([("key", "i8"), ("node", "i8")])
    keys = np.array([1 << 32 | 2, 2 << 32 | 1, 9 << 32, 9 << 32])

    def build_memberships(batch):
        return packed.records(
            dtype, key=keys[batch["id"].to_numpy()], node=batch["id"].to_numpy()
        )

    duplicates_df = packed.find_duplicate_key_records(
        spark.range(4, numPartitions=4), build_memberships, dtype, 4
    )
    assert sorted_tuples(duplicates_df, "node") == [(2,), (3,)]
