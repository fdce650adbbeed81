"""Check that an indexed store preserves rows, joins without a shuffle, and supports partition and bucket pruning."""

import re
import shutil

import pyarrow.parquet as pq
import pytest

from reelshelf.catalog import ACTOR, ATTRIBUTES, STORE_SCHEMAS
from reelshelf.operators import explore
from reelshelf.plans import analytics, scorecard, warehouse
from reelshelf.sources import buckets
from reelshelf.sources.store import Store
from reelshelf.sources.tables import read_titles
from reelshelf.sources.versions import Versions
from reelshelf.streaming import jobs as stream_jobs
from tests.catalogs import sorted_tuples
from tests.comparing import assert_same_rows, physical_plan


@pytest.fixture(scope="module")
def indexed_dir(spark, awkward_dir, tmp_path_factory) -> str:
    """Copy a published store to a path not registered in the session catalog, to simulate a new Spark session."""
    root = tmp_path_factory.mktemp("indexed")
    warehouse.index_store(spark, awkward_dir, str(root / "published here"), n_buckets=4)
    copy_dir = shutil.copytree(
        Versions(spark, str(root / "published here")).current().path,
        root / "it's a copy",
    )
    shutil.copy(f"{awkward_dir}/raw_titles.parquet", copy_dir)
    return str(copy_dir)


def count_show_id_shuffles(df) -> int:
    return len(re.findall(r"Exchange hashpartitioning\(show_id", physical_plan(df)))


def get_scan_node(df):
    return df._jdf.queryExecution().executedPlan().collectLeaves().head()


def count_scanned_rows(df) -> int:
    """Execute a simple filter query and return the number of rows output by its Parquet scan."""
    df.collect()
    return get_scan_node(df).metrics().apply("numOutputRows").value()


def test_indexing_preserves_data_and_deduplicates_links(
    spark, awkward_dir, indexed_dir
):
    source = Store.read(spark, awkward_dir).with_distinct_links()
    indexed = Store.read(spark, indexed_dir)
    for name in STORE_SCHEMAS:
        assert indexed.table(name).dtypes == source.table(name).dtypes
        assert sorted_tuples(indexed.table(name)) == sorted_tuples(source.table(name))


def test_titles_and_links_are_joined_without_a_shuffle(
    spark, settings, awkward_dir, indexed_dir
):
    unindexed = Store.read(spark, awkward_dir)
    indexed = Store.read(spark, indexed_dir)
    assert (
        count_show_id_shuffles(explore.get_browsable_titles(indexed))
        == 0
        < count_show_id_shuffles(explore.get_browsable_titles(unindexed))
    )
    assert (
        count_show_id_shuffles(analytics.genre_leaders_by_country(spark, indexed_dir))
        == 0
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for attribute in ATTRIBUTES:
        assert "Exchange" not in physical_plan(
            indexed.titles.join(indexed.links(attribute), "show_id")
        )
        assert (
            count_show_id_shuffles(
                unindexed.titles.join(unindexed.links(attribute), "show_id")
            )
            == 2
        )


def test_type_filter_prunes_partitions_and_id_filter_prunes_buckets(spark, indexed_dir):
    tv_shows_df = read_titles(spark, indexed_dir).filter("type = 'TV Show'")
    assert re.search(r"PartitionFilters: \[[^\]]*= TV Show", physical_plan(tv_shows_df))
    assert count_scanned_rows(tv_shows_df) == tv_shows_df.count() > 0
    links_df = Store.read(spark, indexed_dir).links(ACTOR).filter("show_id = 's1'")
    assert get_scan_node(links_df).optionalBucketSet().get().cardinality() == 1


@pytest.mark.parametrize(
    "job",
    [
        warehouse.title_corpus,
        warehouse.check_foreign_keys,
        warehouse.upsert_titles,
        analytics.genre_leaders_by_country,
        scorecard.kpi_scorecard,
        stream_jobs.stream_genre_additions,
    ],
)
def test_jobs_return_same_rows_on_indexed_store(
    spark, indexed_dir, distinct_links_dir, job
):
    assert_same_rows(
        sorted_tuples(job(spark, indexed_dir)),
        sorted_tuples(job(spark, distinct_links_dir)),
    )


@pytest.mark.parametrize(
    "job",
    [warehouse.merge_delivery, warehouse.cascade_delete, warehouse.remove_orphans],
)
def test_store_stays_indexed_after_update(
    spark, indexed_dir, distinct_links_dir, tmp_path, job
):
    assert sorted_tuples(job(spark, indexed_dir, str(tmp_path))) == sorted_tuples(
        job(spark, distinct_links_dir)
    )
    assert (
        count_show_id_shuffles(
            explore.get_browsable_titles(
                Store.read(spark, Versions(spark, str(tmp_path)).current().path)
            )
        )
        == 0
    )
