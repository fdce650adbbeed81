"""The library of standard catalog queries, plus additional reports on growth and credits."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelshelf.catalog import ACTOR, COUNTRY, DIRECTOR, GENRE
from reelshelf.functions.formulas import literal, aliased_columns
from reelshelf.operators import analytics, credits, sketches, trends
from reelshelf.operators.analytics import TOP_N
from reelshelf.operators.combine import union_by_name
from reelshelf.session import run_concurrently
from reelshelf.sources.store import Store
from reelshelf.sources.tables import read_titles
from reelshelf.sources.versions import resolve_output
from reelshelf.sources.workspace import leaves_only_its_result


def content_type_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies and series, with each type's share of the catalog."""
    return analytics.compute_category_shares(read_titles(spark, data_dir), "type")


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of rated titles by maturity rating."""
    return analytics.compute_category_shares(read_titles(spark, data_dir), "rating")


def content_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies and series by decade of release."""
    return analytics.content_by_decade(read_titles(spark, data_dir))


def catalog_growth_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the titles added per year, with a running total."""
    return analytics.catalog_growth(read_titles(spark, data_dir))


def content_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket titles by the number of years between their release and their addition to the catalog."""
    return analytics.content_freshness(read_titles(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Rank the known countries that produce the most titles."""
    return analytics.get_top_names(Store.read(spark, data_dir), COUNTRY, n)


def top_genres(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Rank the most common genres."""
    return analytics.get_top_names(
        Store.read(spark, data_dir), GENRE, n, known_only=False
    )


def top_directors(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Rank the known directors with the most titles."""
    return analytics.get_top_names(Store.read(spark, data_dir), DIRECTOR, n)


def top_actors(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Rank the known actors who appear in the most titles."""
    return analytics.get_top_names(Store.read(spark, data_dir), ACTOR, n)


def avg_movie_runtime_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average movie runtime per release decade."""
    return analytics.movie_runtime_by_decade(read_titles(spark, data_dir))


def genre_leaders_by_country(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Find the most common genre in each of the top producing countries."""
    return analytics.genre_leaders_by_country(Store.read(spark, data_dir), n)


@dataclass(frozen=True)
class Query:
    """A standard query and the business question it answers."""

    run: Callable[[SparkSession, str], DataFrame]
    question: str


QUERY_LIBRARY = {
    query.run.__name__: query
    for query in (
        Query(content_type_split, "Do we carry more movies or more series?"),
        Query(rating_distribution, "For which ages is the catalog rated?"),
        Query(content_by_decade, "From which decades do the titles come?"),
        Query(
            catalog_growth_by_year,
            "How many titles arrived each year, and how many were there by then?",
        ),
        Query(content_freshness, "How long after release do titles reach us?"),
        Query(top_countries, "Where are most of the titles made?"),
        Query(top_genres, "Under which genres are most titles listed?"),
        Query(top_directors, "Who directed the most titles?"),
        Query(top_actors, "Who has the most acting credits?"),
        Query(
            avg_movie_runtime_by_decade,
            "How long does the average movie of each decade run?",
        ),
        Query(
            genre_leaders_by_country,
            "Which genre leads in each of the largest producing countries?",
        ),
    )
}


def run_analytics_library(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keys: Sequence[str] = tuple(QUERY_LIBRARY),
) -> DataFrame:
    """Run the library queries named in ``keys`` (all by default) and publish each result under its key."""
    unknown_keys = [key for key in keys if key not in QUERY_LIBRARY]
    if unknown_keys:
        raise KeyError(
            f"No such query: {', '.join(unknown_keys)}. The library has: {', '.join(QUERY_LIBRARY)}."
        )
    output_root = resolve_output(spark, out_dir, "library")

    def publish_query(key: str) -> DataFrame:
        result = output_root.child(key).publish(
            {key: QUERY_LIBRARY[key].run(spark, data_dir)}
        )[key]
        query_no = str(list(QUERY_LIBRARY).index(key) + 1)
        question = literal(QUERY_LIBRARY[key].question)
        return result.agg(
            *aliased_columns(
                query_key=literal(key),
                query_no=query_no,
                n_rows="count(*)",
                question=question,
            )
        )

    return union_by_name(
        run_concurrently(
            spark, *(partial(publish_query, key) for key in dict.fromkeys(keys))
        )
    )


def added_by_year_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot yearly additions into separate columns for movies and series."""
    return analytics.added_by_year_type(read_titles(spark, data_dir))


def overview_chart_data(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the data for the overview charts: types, yearly additions, decades, genres and countries."""
    charts = analytics.build_chart_data(Store.read(spark, data_dir))
    return resolve_output(spark, out_dir, "charts").publish({"charts": charts})[
        "charts"
    ]


def genre_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's yearly additions, share, year-over-year growth and running total."""
    return trends.compute_genre_trends(Store.read(spark, data_dir))


def monthly_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly series of additions per type, with a trailing 12-month total."""
    return trends.compute_monthly_additions(read_titles(spark, data_dir))


def top_actors_by_country(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Rank the most-credited actors in each producing country."""
    return credits.top_actors_by_country(Store.read(spark, data_dir), n)


@leaves_only_its_result
def director_actor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find director-actor pairs who worked together repeatedly, with the years their collaboration spans."""
    return credits.director_actor_pairs(Store.read(spark, data_dir))


def approx_actor_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct actors in each year's additions, and cumulatively."""
    return sketches.estimate_actor_reach(Store.read(spark, data_dir))
