"""Check that the shuffle, storage and memory usage of expensive jobs stays proportional to the catalog size."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelshelf.operators import cleaning, merging
from reelshelf.operators.kernels import find_candidate_files
from reelshelf.operators.ledger import Ledger
from reelshelf.session import freeing_shuffles
from reelshelf.sources.store import Store
from reelshelf.sources.tables import TableFolder, read_delivery
from reelshelf.sources.versions import Versions
from reelshelf.sources.workspace import materialize
from reelshelf.streaming.jobs import stream_search_requests
from tests.catalogs import create_df, sorted_tuples
from tests.comparing import physical_plan

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@pytest.fixture
def documents(spark):
    """Return 300 documents that share one hot term, each with a few more drawn from a 40-term vocabulary."""
    rng = random.Random(7)
    vocabulary = [f"w{n}" for n in range(38)] + [
        "\u00e9t\u00e9",
        "\U00020000\U00020001",
    ]
    texts = (
        "hot " + " ".join(rng.choices(vocabulary, k=rng.randint(1, 6)))
        for _ in range(300)
    )
    rows = [
        (f"s{n}", rng.choice(["Movie", "TV Show", None]), text)
        for n, text in enumerate(texts)
    ]
    return create_df(spark, "show_id string, type string, text string", rows)


@pytest.fixture
def writes(monkeypatch) -> list[tuple[str, str, bool]]:
    """Record each table write as (table name, physical plan, whether shuffle file cleanup is enabled)."""
    original_write = TableFolder.write
    recorded_writes = []

    def record_write(folder, name, df, *args, **options):
        recorded_writes.append(
            (
                name,
                physical_plan(df),
                folder.spark.conf.get(SHUFFLE_CLEANUP_KEY, None) == "true",
            )
        )
        return original_write(folder, name, df, *args, **options)

    monkeypatch.setattr(TableFolder, "write", record_write)
    return recorded_writes


@pytest.fixture
def store_and_delivery(spark, small_dir, monkeypatch):
    monkeypatch.setattr(merging, "ROWS_PER_PARTITION", 50)
    incoming_df = cleaning.filter_loadable(
        cleaning.clean_rows(read_delivery(spark, small_dir))
    )
    return Store.read(spark, small_dir), materialize(incoming_df)


def max_shuffle_partitions(plan: str, key: str) -> int:
    return max(
        map(int, re.findall(rf"hashpartitioning\({key}#\d+, (\d+)\)", plan)), default=0
    )


def test_link_merge_partition_count_scales_with_row_count(store_and_delivery):
    store, incoming_df = store_and_delivery
    merged_tables = merging.merge_names_and_links(
        store, incoming_df, merging.assign_ids(store, incoming_df)
    )
    assert (
        max_shuffle_partitions(physical_plan(merged_tables["title_cast"]), "show_id")
        >= store.table("title_cast").count() / 50
    )


def test_name_matching_partition_count_scales_with_row_count(
    store_and_delivery, writes
):
    store, incoming_df = store_and_delivery
    merging.assign_ids(store, incoming_df)
    assert (
        max(max_shuffle_partitions(plan, "name") for _, plan, _ in writes)
        >= store.table("actors").count() / 50
    )


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_job_ends(spark):
    first = freeing_shuffles(spark)
    second = freeing_shuffles(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is None


def test_search_stream_fits_once_without_shuffling_postings(
    spark, small_dir, tmp_path, writes
):
    assert not stream_search_requests(
        spark, small_dir, str(tmp_path), batches=2
    ).isEmpty()
    ((plan, cleanup_enabled),) = (
        (plan, cleanup_enabled)
        for name, plan, cleanup_enabled in writes
        if name == "weights"
    )
    assert cleanup_enabled and not re.search("Exchange (hash|range)", plan)


def test_ledger_compare_does_not_shuffle_new_title_rows(spark, settings, tmp_path):
    settings({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    incoming_df = spark.range(20_000).selectExpr(
        "'s' || id AS show_id", "'new' AS term"
    )
    with Versions(spark, str(tmp_path)).new() as version:
        Ledger.start(
            create_df(
                spark,
                "show_id string, term string",
                [("s1", "new"), ("s2", "old"), ("x", "old")],
            ),
            version,
        )
    revision = Ledger.open(version).compare(incoming_df, materialize)
    assert (revision.n_changed, revision.n_new, revision.n_gone) == (19_999, 19_998, 0)
    assert sorted_tuples(revision.differences.filter("sign != 1")) == [
        ("s2", "old", -1)
    ]
    assert sorted_tuples(revision.rows) == sorted_tuples(
        incoming_df.filter("show_id != 's1'")
    )
    assert "Exchange hash" not in physical_plan(revision.rows)


def test_search_stream_fit_avoids_term_level_shuffles_and_joins(
    spark, small_dir, tmp_path, writes
):
    assert not stream_search_requests(
        spark, small_dir, str(tmp_path), batches=2
    ).isEmpty()
    plans = [plan for name, plan, _ in writes if name in ("frequencies", "weights")]
    assert len(plans) == 2 and not any(
        re.search("Exchange hash|Join", plan) for plan in plans
    )


def test_unsharded_file_index_is_read_as_single_shard():
    files = [["b", "one"], ["d", "two"], ["d", "three"], ["k", "four"]]
    candidates = [find_candidate_files(files, [term]) for term in "acdez"]
    assert (
        candidates == [set(), {0}, {0, 1, 2}, {1, 2}, {3}]
        and find_candidate_files([], ["a"]) == set()
    )
