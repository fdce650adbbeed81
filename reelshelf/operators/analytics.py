"""Standard catalog analytics: composition, growth, freshness and top-N rankings.

Unpartitioned windows are only applied to counts per type, rating, year or bucket, whose cardinality does not
grow with the catalog. Where ``n`` is a SQL expression, it is the row weight: the number of titles a row represents.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from reelshelf.catalog import ATTRIBUTES, COUNTRY, GENRE, MultiValuedAttribute
from reelshelf.functions.formulas import (
    YEARS_TO_ADD,
    DECADE,
    literal,
    aliased_columns,
    percent,
    inline_rows_expr,
    total,
)
from reelshelf.operators.combine import union_with_label
from reelshelf.operators.ranking import top
from reelshelf.sources.store import Store

TOP_N = 15

# Freshness bucket labels mapped to their maximum lag in years (inclusive).
LAG_BUCKETS = {"0-1 yr (new release)": 1, "2-3 yrs": 3, "4-10 yrs": 10}
OLDEST_BUCKET = "10+ yrs (catalog / classic)"

TITLE_DIMENSIONS = (
    "type",
    "rating",
    "year_added",
    "release_year",
    "duration_unit",
    "duration_value",
)
TYPE_COUNT_EXPRS = {
    "movies": "count_if(type = 'Movie')",
    "tv_shows": "count_if(type = 'TV Show')",
}

_PCT_OF_CATALOG_EXPR = (
    f"round({percent('n_titles', 'sum(n_titles) OVER ()')}, 2) AS pct_of_catalog"
)


def compute_category_shares(titles: DataFrame, column: str, n: str = "1") -> DataFrame:
    """Return the count and percentage of titles per non-null value of a categorical ``column``, largest first."""
    counts_df = (
        titles.filter(f"{column} IS NOT NULL")
        .groupBy(column)
        .agg(*aliased_columns(n_titles=f"sum({n})"))
    )
    return counts_df.selectExpr("*", _PCT_OF_CATALOG_EXPR).orderBy(
        desc("n_titles"), column
    )


def content_by_decade(titles: DataFrame, n: str = "1") -> DataFrame:
    """Count movies, TV shows and total titles per release decade."""
    count_cols = aliased_columns(
        movies=total(n, "type = 'Movie'"),
        tv_shows=total(n, "type = 'TV Show'"),
        total=total(n),
    )
    return (
        titles.groupBy(*aliased_columns(decade=DECADE))
        .agg(*count_cols)
        .orderBy("decade")
    )


def count_titles_by(
    titles: DataFrame, dimensions: Sequence[str] = TITLE_DIMENSIONS
) -> DataFrame:
    """Return the title count ``n`` for each combination of the low-cardinality ``dimensions``."""
    return titles.groupBy(*dimensions).agg(*aliased_columns(n="count(*)"))


def count_yearly_additions(
    titles: DataFrame, *group_cols: str, n: str = "1"
) -> DataFrame:
    """Return ``titles_added`` per year with additions and any extra ``group_cols``, weighting rows by ``n``."""
    return (
        titles.filter("year_added IS NOT NULL")
        .groupBy("year_added", *group_cols)
        .agg(*aliased_columns(titles_added=f"sum({n})"))
    )


def catalog_growth(titles: DataFrame, n: str = "1") -> DataFrame:
    """Return the titles added per year and the cumulative catalog size."""
    cumulative_expr = (
        "sum(titles_added) OVER (ORDER BY year_added) AS cumulative_titles"
    )
    return (
        count_yearly_additions(titles, n=n)
        .selectExpr("*", cumulative_expr)
        .orderBy("year_added")
    )


def added_by_year_type(titles: DataFrame) -> DataFrame:
    """Count the titles added per year, with separate columns for movies and TV shows."""
    return (
        titles.filter("year_added IS NOT NULL")
        .groupBy("year_added")
        .agg(*aliased_columns(**TYPE_COUNT_EXPRS))
        .orderBy("year_added")
    )


def content_freshness(titles: DataFrame, n: str = "1") -> DataFrame:
    """Bucket titles by the lag in years between release and addition, excluding those with an unknown lag."""
    when_clauses = " ".join(
        f"WHEN lag <= {max_lag} THEN {literal(label)}"
        for label, max_lag in LAG_BUCKETS.items()
    )
    return (
        titles.select(*aliased_columns(lag=YEARS_TO_ADD, n=n))
        .filter("lag IS NOT NULL")
        .groupBy(
            *aliased_columns(
                freshness_bucket=f"CASE {when_clauses} ELSE {literal(OLDEST_BUCKET)} END"
            )
        )
        .agg(*aliased_columns(n_titles="sum(n)", least_lag="min(lag)"))
        .selectExpr(
            "freshness_bucket",
            "row_number() OVER (ORDER BY least_lag) AS bucket_no",
            "n_titles",
            _PCT_OF_CATALOG_EXPR,
        )
        .orderBy("bucket_no")
    )


def movie_runtime_by_decade(
    titles: DataFrame, min_movies: int = 10, n: str = "1"
) -> DataFrame:
    """Return the mean movie runtime per release decade with at least ``min_movies`` movies, weighting rows by ``n``."""
    mean_expr = f"sum({n} * double(duration_value)) / sum({n}) FILTER (WHERE duration_value IS NOT NULL)"
    return (
        titles.filter("type = 'Movie' AND duration_unit = 'Minutes'")
        .groupBy(*aliased_columns(decade=DECADE))
        .agg(
            *aliased_columns(
                n_movies=f"sum({n})", avg_runtime_min=f"round({mean_expr}, 1)"
            )
        )
        .filter(f"n_movies >= {min_movies}")
        .orderBy("decade")
    )


def count_links_by_name(
    store: Store, attribute: MultiValuedAttribute, known_only: bool = False
) -> DataFrame:
    """Return ``n_titles`` per linked name. Links are pre-aggregated by ID so that hot keys do not skew the join."""
    link_counts_df = (
        store.links(attribute)
        .groupBy(attribute.id_column)
        .agg(*aliased_columns(n_links="count(*)"))
    )
    named_counts_df = link_counts_df.join(
        store.names(attribute, known_only), attribute.id_column
    )
    return named_counts_df.groupBy(attribute.name_column).agg(
        *aliased_columns(n_titles="sum(n_links)")
    )


def get_top_names(
    store: Store,
    attribute: MultiValuedAttribute,
    n: int = TOP_N,
    known_only: bool = True,
) -> DataFrame:
    """Return the ``n`` names with the most links, breaking ties by name."""
    return top(
        count_links_by_name(store, attribute, known_only),
        [desc("n_titles"), attribute.name_column],
        n,
    )


def genre_leaders_by_country(store: Store, n: int = TOP_N) -> DataFrame:
    """Return each country's most common genres, including ties, for the countries with the most genre links."""
    pairs_df = store.tags(COUNTRY, known_only=True).join(store.tags(GENRE), "show_id")
    return rank_genres_by_country(
        pairs_df.groupBy("country_name", "genre_name").agg(
            *aliased_columns(n_titles="count(*)")
        ),
        n,
    )


def rank_genres_by_country(pair_counts: DataFrame, n: int = TOP_N) -> DataFrame:
    """Compute ``genre_leaders_by_country`` from pre-aggregated ``country_name, genre_name, n_titles`` rows."""
    top_genres_df = (
        pair_counts.withColumnRenamed("genre_name", "top_genre")
        .selectExpr(
            "*",
            "max(n_titles) OVER (PARTITION BY country_name) AS highest",
            "sum(n_titles) OVER (PARTITION BY country_name) AS weight",
        )
        .filter("n_titles = highest")
    )
    return top(top_genres_df, [desc("weight"), "country_name", "top_genre"], n).drop(
        "highest", "weight"
    )


def count_by_decade_and_type(titles: DataFrame) -> DataFrame:
    """Return ``content_by_decade`` in long format (``decade, type, n_titles``), including zero counts."""
    unpivot_expr = inline_rows_expr(
        [
            {"type": "'Movie'", "n_titles": "movies"},
            {"type": "'TV Show'", "n_titles": "tv_shows"},
        ]
    )
    return (
        titles.groupBy(*aliased_columns(decade=DECADE))
        .agg(*aliased_columns(**TYPE_COUNT_EXPRS))
        .selectExpr("decade", unpivot_expr)
    )


def build_chart_data(store: Store) -> DataFrame:
    """Build one long-format table (``chart, label, series, n_titles``) for the five overview charts."""
    titles = store.titles
    chart_dfs = {
        "type_split": titles.groupBy("type")
        .count()
        .selectExpr("type", "'All'", "count"),
        "added_by_year": count_yearly_additions(titles, "type").selectExpr(
            "string(year_added)", "type", "titles_added"
        ),
        "decade_by_type": count_by_decade_and_type(titles).selectExpr(
            "string(decade)", "type", "n_titles"
        ),
        "genre": count_links_by_name(store, GENRE).selectExpr(
            "genre_name", "'All'", "n_titles"
        ),
        "country": count_links_by_name(store, COUNTRY, known_only=True).selectExpr(
            "country_name", "'All'", "n_titles"
        ),
    }
    return union_with_label(
        "chart",
        {
            chart: df.toDF("label", "series", "n_titles")
            for chart, df in chart_dfs.items()
        },
    )


def compute_lookup_statistics(store: Store) -> DataFrame:
    """Compute statistics for each ``key_value`` of the store's lookup columns, identified by ``index_name``.

    ``n_rows`` counts the titles or links with that value, and the other metrics describe the matching titles.
    """
    dfs_by_key = dict.fromkeys(
        ("type", "release_year", "year_added"),
        store.titles.withColumn("is_title", lit(True)),
    )
    dfs_by_key |= {
        attr.id_column: store.links(attr).join(dfs_by_key["type"], "show_id", "left")
        for attr in ATTRIBUTES
    }
    metric_cols = aliased_columns(
        n_rows="count(*)",
        n_titles="count(is_title)",
        n_movies=TYPE_COUNT_EXPRS["movies"],
        first_year="min(release_year)",
        last_year="max(release_year)",
    )
    stats_by_key = {
        key: df.groupBy(*aliased_columns(key_value=f"string({key})")).agg(*metric_cols)
        for key, df in dfs_by_key.items()
    }
    return union_with_label("index_name", stats_by_key).filter("key_value IS NOT NULL")
