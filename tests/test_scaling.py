"""Tests for skew handling, partition balance and physical plan structure."""

import random
import re
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from reelshelf.catalog import ACTOR, DIRECTOR
from reelshelf.operators import explore, insights, ranking, skew
from reelshelf.plans import analytics, ingest, warehouse
from reelshelf.plans import explore as explore_jobs
from reelshelf.sources import workspace
from reelshelf.sources.store import Store
from reelshelf.sources.tables import create_single_request
from tests.catalogs import create_df, sorted_tuples
from tests.comparing import physical_plan
from tests.failures import simulate_executor_loss


@pytest.fixture(autouse=True)
def as_on_large_tables(settings):
    """Disable automatic broadcast joins and partition coalescing to simulate large tables."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def skewed(spark):
    """Return 9,000 rows, a third of which have key 0."""
    return spark.range(9_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id div 2) AS key", "id"
    )


def max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        partition_id for (partition_id,) in df.select(spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def count_shuffles(df) -> int:
    return len(re.findall(r"Exchange (?:hash|range)partitioning", physical_plan(df)))


def test_row_numbers_span_partitions_and_are_stable_after_executor_loss(spark):
    rng = random.Random(4)
    rows = [(rng.choice("aaaabc"), value) for value in rng.sample(range(10**6), 3_000)]
    numbered_df = ranking.add_row_numbers(
        create_df(spark, "g string, v int", rows), ["v"], "n", within=["g"]
    )
    simulate_executor_loss(spark)
    by_group = [sorted(row for row in rows if row[0] == group) for group in "abc"]
    assert sorted_tuples(numbered_df) == [
        (*row, n) for group in by_group for n, row in enumerate(group, 1)
    ]


def test_sort_rows_distributes_hot_key_across_partitions(skewed):
    assert max_partition_share(ranking.sort_rows(skewed, ["key", "id"])) < 0.2


@pytest.mark.parametrize("n", [0, 2, 2_000])
def test_top_n_per_group_with_hot_key(skewed, n):
    top_df = ranking.top_n_per_group(
        skewed.filter("id % 3 = 0"), ["key"], [desc("id")], n
    )
    assert sorted_tuples(top_df, "rank", "id") == [
        (rank, 9_000 - 3 * rank) for rank in range(1, n + 1)
    ]


def test_small_top_n_applies_partial_limit_before_shuffle(skewed):
    plan = physical_plan(ranking.top_n_per_group(skewed, ["key"], ["id"], 15))
    assert re.search(
        r"Exchange hashpartitioning.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL
    )


@pytest.mark.parametrize("max_hot_keys", [5, 10_000])
def test_lookup_join_avoids_partition_skew(skewed, max_hot_keys):
    counts_df = skewed.groupBy("key").count()
    joined_df = skew.lookup_join(skewed, counts_df, "key", "count", max_hot_keys)
    assert sorted_tuples(joined_df) == sorted_tuples(skewed.join(counts_df, "key"))
    assert max_partition_share(joined_df) < 0.2


def test_lookup_join_matches_keys_too_long_to_broadcast(spark):
    df = create_df(
        spark, "key string, id int", [("k" * 500, 1), ("k" * 500, 2), ("k", 3)]
    )
    assert sorted_tuples(
        skew.lookup_join(df, df.groupBy("key").count(), "key", "count"), "id", "count"
    ) == [(1, 2), (2, 2), (3, 1)]


def test_repeated_join_avoids_partition_skew(skewed):
    lookup_df = (
        skewed.select("key")
        .distinct()
        .filter("key % 5 < 4")
        .selectExpr("key", "-key AS number")
    )
    with skew.repeated_join(skewed, "key", hot_rows=100) as join:
        assert sorted_tuples(join(lookup_df)) == sorted_tuples(
            skewed.join(lookup_df, "key")
        )
        assert max_partition_share(join(lookup_df)) < 0.2


def test_repeated_join_does_not_shuffle_or_sort_cached_side(spark, skewed):
    with skew.repeated_join(skewed, "key") as join:
        for _ in range(2):
            joined_df = join(spark.range(100).toDF("key").groupBy("key").count())
            joined_df.collect()
        plan_above_cache = physical_plan(joined_df).partition("InMemoryTableScan")[0]
    assert (
        "SortMergeJoin" in plan_above_cache
        and "Exchange" not in plan_above_cache
        and "Sort [" not in plan_above_cache
    )


def test_aqe_splits_skewed_partition_in_name_join(spark, settings, skewed):
    config_names = (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
        "skewJoin.skewedPartitionFactor",
    )
    settings({f"spark.sql.adaptive.{name}": "2" for name in config_names})
    links_df = skewed.selectExpr("string(id) AS show_id", "key AS actor_id")
    actors_df = spark.range(5_000).selectExpr(
        "id AS actor_id", "string(id) AS actor_name"
    )
    tags_df = Store.of({"title_cast": links_df, "actors": actors_df}).tags(ACTOR)
    assert len(tags_df.collect()) == 9_000
    assert "skew=true" in physical_plan(tags_df)


@pytest.fixture
def mostly_unknown(spark, settings, skewed) -> Store:
    """Disable AQE skew joins and return a store where a third of the cast links reference the "Unknown" placeholder."""
    settings({"spark.sql.adaptive.skewJoin.enabled": "false"})
    actors_df = spark.range(5_000).selectExpr(
        "id AS actor_id", "if(id = 0, 'Unknown', string(id)) AS actor_name"
    )
    return Store.of(
        {
            "title_cast": skewed.selectExpr("string(id) AS show_id", "key AS actor_id"),
            "actors": actors_df,
        }
    )


def test_placeholder_links_are_distributed_or_filtered_before_shuffle(mostly_unknown):
    all_links_df, known_links_df = (
        mostly_unknown.named_links(ACTOR, known_only) for known_only in (False, True)
    )
    assert (all_links_df.count(), known_links_df.count()) == (
        9_000,
        5_999,
    ) and max_partition_share(all_links_df) < 0.2
    plan_before_shuffle = physical_plan(known_links_df).split(
        "Exchange hashpartitioning"
    )[1]
    assert re.search(r"Filter .*NOT .*<=> [Ss]ubquery", plan_before_shuffle)


def test_salted_join_avoids_partition_skew(spark, skewed):
    left_df = skewed.selectExpr("*", "if(key = 0, 3000, 2) AS size")
    right_df = create_df(
        spark, "key long, size int, asker int", [(0, 3000, 1), (0, 3000, 2), (5, 2, 3)]
    )
    joined_df = skew.salted_join(
        left_df, right_df, "key", "size", "id", rows_per_salt=20
    )
    assert sorted_tuples(joined_df, "id", "asker") == sorted_tuples(
        skewed.join(right_df, "key"), "id", "asker"
    )
    assert max_partition_share(joined_df) < 0.25


def test_unfiltered_request_join_avoids_partition_skew(spark, settings, medium_dir):
    settings({"spark.sql.shuffle.partitions": "32"})
    matched_df = explore.matches(
        explore.get_browsable_titles(Store.read(spark, medium_dir)),
        create_single_request(spark),
    )
    assert max_partition_share(matched_df) < 0.2


def test_insights_plan_does_not_rescan_titles(spark, small_dir):
    assert "/titles.parquet" not in physical_plan(
        insights.generate_insights(Store.read(spark, small_dir))
    )


def test_tiled_join_emits_each_pair_once_and_avoids_partition_skew(spark):
    members_df = spark.range(120).selectExpr("0 AS key", "120 AS size", "id")
    join_sides = members_df.withColumnRenamed("id", "a"), members_df.withColumnRenamed(
        "id", "b"
    )
    joined_df = skew.tiled_join(
        *join_sides, "key", "size", ("a", "b"), rows_per_tile=10
    )
    assert sorted_tuples(joined_df, "a", "b") == [
        (a, b) for a in range(120) for b in range(120)
    ]
    assert max_partition_share(joined_df) < 0.25


@pytest.mark.parametrize(
    "job",
    [
        ingest.validate_catalog,
        ingest.cleaning_summary,
        explore_jobs.facet_counts,
        explore_jobs.facet_cube,
    ],
)
def test_unused_description_column_is_pruned(spark, small_dir, job):
    assert "description" not in physical_plan(job(spark, small_dir))


def test_filters_are_pushed_down_to_scan(spark, small_dir):
    assert "EqualTo(duration_unit,Minutes)" in physical_plan(
        analytics.avg_movie_runtime_by_decade(spark, small_dir)
    )
    filtered_df = explore.filter_titles(
        explore.get_browsable_titles(Store.read(spark, small_dir)),
        year_from=2001,
        type_filter="Movie",
    )
    assert all(
        predicate in physical_plan(filtered_df)
        for predicate in (
            "GreaterThanOrEqual(release_year,2001)",
            "EqualTo(type,Movie)",
        )
    )


def test_plans_avoid_redundant_shuffles(spark, small_dir):
    assert count_shuffles(ingest.validate_catalog(spark, small_dir)) == 1
    # Two shuffles for each of the four link-to-name joins, one for the combined links and one for the titles.
    assert count_shuffles(warehouse.title_corpus(spark, small_dir)) == 4 * 2 + 1 + 1
    # Each side is joined to its name table, then shuffled once for both deduplication and the final join.
    store = Store.read(spark, small_dir)
    assert (
        count_shuffles(
            store.tags(DIRECTOR, known_only=True).join(
                store.tags(ACTOR, known_only=True), "show_id"
            )
        )
        == 2 * 3
    )


def test_scratch_tables_use_shared_storage_and_are_deleted_on_exit(spark):
    with workspace.scratch(spark) as materialize:
        path = Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            workspace.get_shared_folder(spark).removeprefix("file:")
        )
    assert not path.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
