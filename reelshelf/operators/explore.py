"""Catalog filtering and facet counts, for a single filter set or a table of requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, lit

from reelshelf.catalog import COUNTRY, GENRE, NOT_RATED, REQUEST_SCHEMA, UNKNOWN
from reelshelf.functions.formulas import literal, aliased_columns, inline_rows_expr
from reelshelf.operators.analytics import TOP_N, count_links_by_name
from reelshelf.operators.combine import union_with_label, union_by_name
from reelshelf.operators.corpus import join_array_columns, with_names
from reelshelf.operators.ranking import add_row_numbers, sort_rows, top_n_per_group
from reelshelf.sources.store import Store
from reelshelf.sources.workspace import materialize

BROWSE_COLUMNS = ("title", "type", "release_year", "rating", "genres", "countries")
MAX_PARTITIONS = 1_024

# Categorical filters as (request values, title values) expressions, most selective first.
# A filter with no selected values is disabled.
FILTER_FIELDS = (
    ("genre_names", "genres"),
    ("country_names", "countries"),
    ("ratings", "array(rating)"),
    ("if(type_filter != 'All', array(type_filter), NULL)", "array(type)"),
)

FILTER_PREDICATE = """
    (year_from IS NULL OR release_year >= year_from) AND (year_to IS NULL OR release_year <= year_to)
    AND (type_filter IS NULL OR type_filter = 'All' OR type = type_filter)
    AND (coalesce(array_size(ratings), 0) = 0 OR array_contains(ratings, rating))
    AND (coalesce(array_size(genre_names), 0) = 0 OR arrays_overlap(genre_names, genres))
    AND (coalesce(array_size(country_names), 0) = 0 OR arrays_overlap(country_names, countries))
"""


def get_browsable_titles(store: Store) -> DataFrame:
    """Return the titles with the ``genres`` and ``countries`` arrays needed for filtering."""
    return with_names(store.titles, store, (GENRE, COUNTRY))


def filter_titles(
    titles: DataFrame,
    year_from: int | None = None,
    year_to: int | None = None,
    type_filter: str | None = None,
    ratings: Sequence[str] = (),
    genre_names: Sequence[str] = (),
    country_names: Sequence[str] = (),
) -> DataFrame:
    """Apply one filter set to ``get_browsable_titles`` output. Year and type are pushed down to the Parquet scan."""
    filter_values = {
        "year_from": year_from,
        "year_to": year_to,
        "type_filter": type_filter,
        "ratings": list(ratings),
        "genre_names": list(genre_names),
        "country_names": list(country_names),
    }
    literal_cols = {
        name: lit(value).cast(REQUEST_SCHEMA[name].dataType)
        for name, value in filter_values.items()
    }
    return titles.withColumns(literal_cols).filter(FILTER_PREDICATE).drop(*literal_cols)


def matches(titles: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``request_id`` and the title columns for each request and matching ``get_browsable_titles`` row.

    To avoid a cross join, requests are exploded on the values of their most selective filter, titles
    are exploded on all their values, and the two are equi-joined. Only a request with no selected values
    is compared with every title. If a pair shares several values, only the first match is kept, so
    deduplication needs no shuffle. The join keys have low cardinality and are all hot, so titles are
    salted and each request is replicated across all salt values.
    """
    n_salts = min(
        int(titles.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        MAX_PARTITIONS,
    )
    match_all_expr = "array('')"
    request_exprs, title_exprs = zip(*FILTER_FIELDS, (match_all_expr, match_all_expr))
    active_filter_cases = " ".join(
        f"WHEN array_size({values_expr}) > 0 THEN {i}"
        for i, values_expr in enumerate(request_exprs)
    )
    salted_requests_df = (
        requests.selectExpr("*", f"CASE {active_filter_cases} END AS filter_no")
        .selectExpr(
            "*",
            f"array_distinct(array({', '.join(request_exprs)})[filter_no]) AS chosen",
        )
        .selectExpr("*", "explode(chosen) AS value")
        .selectExpr("*", f"explode(sequence(0, {n_salts - 1})) AS part")
    )
    titles_by_filter_df = titles.selectExpr(
        "*", f"posexplode(array({', '.join(title_exprs)})) AS (filter_no, owned)"
    )
    salt_expr = f"pmod(hash(show_id), {n_salts}) AS part"
    salted_titles_df = titles_by_filter_df.selectExpr(
        "*", "posexplode(owned) AS (place, value)", salt_expr
    )
    return (
        salted_titles_df.join(
            materialize(salted_requests_df), ["filter_no", "value", "part"]
        )
        .filter(FILTER_PREDICATE)
        .filter(
            "place = 0 OR arrays_overlap(slice(owned, 1, place), chosen) IS NOT TRUE"
        )
        .selectExpr("request_id", *titles.columns)
    )


def match_counts(store: Store, requests: DataFrame) -> DataFrame:
    """Return the matching and total title counts for every request."""
    matches_df = matches(get_browsable_titles(store), requests).selectExpr(
        "request_id", "true AS hit"
    )
    counts_df = (
        union_by_name([matches_df, requests.select("request_id")])
        .groupBy("request_id")
        .agg(*aliased_columns(n_matching="count(hit)"))
    )
    return counts_df.withColumn("n_total", store.titles.agg(count("*")).scalar())


def count_facets(matches_df: DataFrame) -> DataFrame:
    """Count each request's ``matches`` by type, by rating, and by year added and type."""
    facets = {
        "type": "type",
        "rating": "rating",
        "year_type": "year_added || ' ' || type",
    }
    facets_expr = inline_rows_expr(
        {"facet": literal(facet), "facet_value": value}
        for facet, value in facets.items()
    )
    return (
        matches_df.selectExpr("request_id", facets_expr)
        .filter("facet_value IS NOT NULL")
        .groupBy("request_id", "facet", "facet_value")
        .agg(*aliased_columns(n_titles="count(*)"))
    )


def get_top_facet_tags(matches_df: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` genres and top ``n`` known countries among each request's ``matches``."""
    facets_expr = inline_rows_expr(
        [
            {"facet": "'genre'", "names": "genres"},
            {"facet": "'country'", "names": "countries"},
        ]
    )
    counts_df = (
        matches_df.selectExpr("request_id", facets_expr)
        .selectExpr("request_id", "facet", "explode(array_distinct(names)) AS name")
        .groupBy("request_id", "facet", "name")
        .agg(*aliased_columns(n_titles="count(*)"))
    )
    return rank_facet_tags(counts_df, n)


def rank_facet_tags(counts_df: DataFrame, n: int = TOP_N) -> DataFrame:
    """Rank precomputed ``request_id, facet, name, n_titles`` counts to produce the ``get_top_facet_tags`` result."""
    known_tags_df = counts_df.filter(f"facet = 'genre' OR name != {literal(UNKNOWN)}")
    top_tags_df = top_n_per_group(
        known_tags_df, ["request_id", "facet"], [desc("n_titles"), "name"], n
    )
    return top_tags_df.select("request_id", "facet", "rank", "name", "n_titles")


def build_browse_lists(matches_df: DataFrame) -> DataFrame:
    """Format each request's ``matches`` for display, range-partitioned and sorted by title so long lists span many tasks."""
    display_df = join_array_columns(
        matches_df.select("request_id", "show_id", *BROWSE_COLUMNS)
    )
    return sort_rows(display_df, ["request_id", "title", "show_id"])


def get_title_options(titles: DataFrame) -> DataFrame:
    """Return the distinct titles, numbered in code point order."""
    return add_row_numbers(
        titles.select("title").dropna().distinct(), ["title"], "option_no"
    )


def get_facet_options(store: Store) -> DataFrame:
    """Return the filter options: year bounds, ratings and genres ordered by name, and countries by title count."""
    titles = store.titles
    year_bounds = [
        {"facet": f"'year_{bound}'", "option_value": f"string({bound}(release_year))"}
        for bound in ("min", "max")
    ]
    options_by_facet = {
        "rating": titles.selectExpr("rating AS option_value").distinct(),
        "genre": count_links_by_name(store, GENRE).selectExpr(
            "genre_name AS option_value"
        ),
        "country": count_links_by_name(store, COUNTRY, known_only=True).toDF(
            "option_value", "n_titles"
        ),
    }
    options_df = union_by_name(
        [
            titles.selectExpr(inline_rows_expr(year_bounds)),
            union_with_label("facet", options_by_facet),
        ]
    ).filter("option_value IS NOT NULL")
    row_number_expr = "row_number() OVER (PARTITION BY facet ORDER BY n_titles DESC, option_value) AS option_no"
    return options_df.selectExpr("facet", row_number_expr, "option_value")


def build_facet_cube(titles: DataFrame) -> DataFrame:
    """Count distinct ``get_browsable_titles`` rows for every combination of type, rating, genre and country, or ``All``.

    Counts are not additive across genres or countries, because a title can have several. Each title is
    therefore exploded into one row per value plus a null row for the total, so plain counts are exact.
    Type and rating are single-valued and are rolled up from those counts.
    """

    def explode_with_total(column: str) -> str:
        return f"explode(array_append(if(size({column}) = 0, array({literal(UNKNOWN)}), array_distinct({column})), NULL))"

    counts_df = (
        titles.selectExpr("*", f"{explode_with_total('genres')} AS genre_name")
        .selectExpr("*", f"{explode_with_total('countries')} AS country_name")
        .groupBy(
            "type",
            *aliased_columns(rating=f"coalesce(rating, {literal(NOT_RATED)})"),
            "genre_name",
            "country_name",
        )
        .agg(*aliased_columns(n="count(*)"))
    )
    facets = ("type", "rating", "genre_name", "country_name")
    grouping_sets = [
        [*group_columns, "genre_name", "country_name"]
        for group_columns in (["type", "rating"], ["type"], ["rating"], [])
    ]
    grouping_id_expr = "8 * grouping(type) + 4 * grouping(rating) + 2 * int(genre_name IS NULL) + int(country_name IS NULL)"
    cube_df = counts_df.groupingSets(grouping_sets, *facets).agg(
        *aliased_columns(rolled_up=grouping_id_expr, n_titles="sum(n)")
    )
    return cube_df.select(
        "rolled_up",
        *aliased_columns(**{facet: f"coalesce({facet}, 'All')" for facet in facets}),
        "n_titles",
    )
