"""Gap-filled time series of catalog additions. Window functions run over per-period counts, never over titles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelshelf.catalog import GENRE
from reelshelf.functions.formulas import aliased_columns, percent
from reelshelf.operators.analytics import count_yearly_additions
from reelshelf.sources.store import Store


def count_genre_additions(titles: DataFrame, genre_tags: DataFrame) -> DataFrame:
    """Count the titles, movies and series added per genre and year. ``titles`` may be a streaming DataFrame."""
    movie_count_expr = "count_if(type = 'Movie')"
    return (
        titles.filter("year_added IS NOT NULL")
        .join(genre_tags, "show_id")
        .groupBy("genre_name", "year_added")
        .agg(
            *aliased_columns(
                titles_added="count(*)",
                movies=movie_count_expr,
                tv_shows=f"count(*) - {movie_count_expr}",
            )
        )
    )


def compute_genre_trends(store: Store) -> DataFrame:
    """Compute each genre's additions, running total, share and year-over-year growth for every year the catalog grew."""
    year_map_expr = "map_from_entries(collect_list(struct(year_added, titles_added)))"
    yearly_totals = (
        count_yearly_additions(store.titles).agg(expr(year_map_expr)).scalar()
    )
    genre_additions = (
        count_genre_additions(store.titles, store.tags(GENRE))
        .groupBy("genre_name")
        .agg(*aliased_columns(added=year_map_expr))
    )
    series = (
        genre_additions.withColumn("calendar", yearly_totals)
        .selectExpr(
            "genre_name", "added", "explode(calendar) AS (year_added, year_total)"
        )
        .selectExpr(
            "*",
            "coalesce(added[year_added], 0) AS titles_added",
            "added[year_added - 1] AS previous",
        )
    )
    return series.selectExpr(
        "genre_name",
        "year_added",
        "titles_added",
        "sum(titles_added) OVER (PARTITION BY genre_name ORDER BY year_added) AS cumulative_titles",
        f"{percent('titles_added', 'year_total')} AS pct_of_year",
        f"coalesce({percent('titles_added - previous', 'previous')}, 0) AS yoy_growth",
    )


def compute_monthly_additions(titles: DataFrame) -> DataFrame:
    """Count additions per type for every month from the first to the last, with trailing 12-month and running totals."""
    counts = (
        titles.filter("date_added IS NOT NULL")
        .groupBy("type", *aliased_columns(month="trunc(date_added, 'month')"))
        .agg(*aliased_columns(n="count(*)"))
    )
    series = (
        counts.selectExpr(
            "*", "min(month) OVER () AS first_month", "max(month) OVER () AS last_month"
        )
        .groupBy("type", "first_month", "last_month")
        .agg(*aliased_columns(added="map_from_entries(collect_list(struct(month, n)))"))
        .selectExpr(
            "type",
            "added",
            "explode(sequence(first_month, last_month, INTERVAL 1 MONTH)) AS month_start",
        )
        .selectExpr(
            "type", "month_start", "coalesce(added[month_start], 0) AS titles_added"
        )
    )
    window_spec = "PARTITION BY type ORDER BY month_start"
    return series.selectExpr(
        "*",
        f"sum(titles_added) OVER ({window_spec} ROWS 11 PRECEDING) AS trailing_12_months",
        f"sum(titles_added) OVER ({window_spec}) AS cumulative_titles",
    )
