"""Catalog browsing jobs: facet options and the results of saved filter sets.

When given ``index_dir`` (the ``out_dir`` of a ``browse_index`` run), a job queries the index saved there instead of
reading the store's tables. If the index does not exist yet, the job builds it first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelshelf.operators import explore
from reelshelf.operators.browsing import BrowseIndex
from reelshelf.operators.corpus import join_array_columns
from reelshelf.operators.ranking import positions_to_row_numbers
from reelshelf.sources.csv_tables import write_csv
from reelshelf.sources.store import Store
from reelshelf.sources.tables import read_requests, read_titles
from reelshelf.sources.versions import resolve_output
from reelshelf.sources.workspace import temporary_tables


def _read_explore_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_requests(spark, data_dir, "explore")


def _match_explore_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.matches(
        explore.get_browsable_titles(Store.read(spark, data_dir)),
        _read_explore_requests(spark, data_dir),
    )


def _index(
    spark: SparkSession, data_dir: str, index_dir: str | None, rebuild: bool = False
) -> BrowseIndex:
    index_versions = resolve_output(spark, index_dir, "browse-index")
    if not rebuild and (current_version := index_versions.current()):
        return BrowseIndex.load(current_version)
    with index_versions.new() as version, temporary_tables(spark):
        return BrowseIndex.build(Store.read(spark, data_dir), version)


def browse_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Save a browse table and filter index, and return the drill-down counts for each saved filter set.

    If both already exist in ``out_dir``, they are reused, unless ``rebuild`` is set to replace them together.
    """
    return _index(spark, data_dir, out_dir, rebuild).further_choices(
        _read_explore_requests(spark, data_dir)
    )


def browse_titles(
    spark: SparkSession,
    data_dir: str,
    year_from: int | None = None,
    year_to: int | None = None,
    type_filter: str | None = None,
    ratings: Sequence[str] = (),
    genres: Sequence[str] = (),
    countries: Sequence[str] = (),
) -> DataFrame:
    """List the titles that match the given filters, sorted by title. With no filters, list the whole catalog."""
    titles = explore.get_browsable_titles(Store.read(spark, data_dir))
    filtered_titles = explore.filter_titles(
        titles, year_from, year_to, type_filter, ratings, genres, countries
    )
    return join_array_columns(
        filtered_titles.select("show_id", *explore.BROWSE_COLUMNS)
    ).orderBy("title", "show_id")


def explore_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """List the titles that match each saved filter set, and export each list as CSV sorted by title.

    Each list is a partition directory ``lists.csv/request_id=...`` with its part files in sort order.
    Empty lists have no directory.
    """
    index = _index(spark, data_dir, index_dir) if index_dir else None
    lists = explore.build_browse_lists(
        index.matches(_read_explore_requests(spark, data_dir))
        if index
        else _match_explore_requests(spark, data_dir)
    )
    with resolve_output(spark, out_dir, "lists").new() as version:
        sorted_lists = lists.sortWithinPartitions(
            "request_id", "title", "show_id"
        ).drop("position")
        write_csv(
            sorted_lists, f"{version.path}/lists.csv", partition_by=["request_id"]
        )
    numbered_lists = positions_to_row_numbers(lists, "list_no", within=["request_id"])
    return numbered_lists.select(
        "request_id", "show_id", "list_no", *explore.BROWSE_COLUMNS
    )


def explore_match_counts(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Return the matching and total title counts for each saved filter set."""
    if index_dir:
        return _index(spark, data_dir, index_dir).match_counts(
            _read_explore_requests(spark, data_dir)
        )
    return explore.match_counts(
        Store.read(spark, data_dir), _read_explore_requests(spark, data_dir)
    )


def facet_counts(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Count each saved filter set's matches by type, by rating, and by year added and type."""
    if index_dir:
        index = _index(spark, data_dir, index_dir)
        return index.value_counts(
            _read_explore_requests(spark, data_dir), ["type", "rating", "year_type"]
        ).drop("first_no")
    return explore.count_facets(_match_explore_requests(spark, data_dir))


def facet_top_tags(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Find the most common genres and countries among each saved filter set's matches."""
    if index_dir:
        counts = _index(spark, data_dir, index_dir).value_counts(
            _read_explore_requests(spark, data_dir), ["genre", "country"]
        )
        return explore.rank_facet_tags(counts.withColumnRenamed("facet_value", "name"))
    return explore.get_top_facet_tags(_match_explore_requests(spark, data_dir))


def facet_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available filter options: year bounds, ratings, genres and countries."""
    return explore.get_facet_options(Store.read(spark, data_dir))


def facet_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute title counts for every combination of the type, rating, genre and country filters."""
    return explore.build_facet_cube(
        explore.get_browsable_titles(Store.read(spark, data_dir))
    )


def title_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sorted list of distinct titles for a title picker."""
    return explore.get_title_options(read_titles(spark, data_dir))
