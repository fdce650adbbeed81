"""Compute the sixteen catalog KPIs.

Each KPI group is one row, aggregated from ``count_titles_by`` or from counts per name, so the titles
are scanned once. The scorecard joins the groups and unpivots them into one row per KPI.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelshelf.catalog import COUNTRY, GENRE, UNKNOWN
from reelshelf.functions.formulas import (
    YEARS_TO_ADD,
    RUNTIME_MINUTES,
    exp_entropy_expr,
    format_decimal_expr,
    literal,
    aliased_columns,
    percent,
    inline_rows_expr,
    total,
)
from reelshelf.operators.analytics import count_links_by_name, count_yearly_additions
from reelshelf.operators.combine import join_summaries
from reelshelf.sources.store import Store

HOME_COUNTRY = "United States"
GROWTH_START_THRESHOLD = 100

# Decimal places and suffix for each unit. Counts use thousands separators instead.
UNIT_FORMATS = {
    "percent": (1, "%"),
    "minutes": (0, " min"),
    "years": (1, " yrs"),
    "factor": (2, "×"),
    "index": (1, ""),
}

HEADLINE_KPIS = (
    "total_titles",
    "movies",
    "tv_shows",
    "additions_cagr",
    "new_release_share",
    "international_share",
)
TILE_KPIS = (*HEADLINE_KPIS, "effective_genres", "median_movie_runtime")


@dataclass(frozen=True)
class Kpi:
    """Display metadata for a KPI. ``context`` is a SQL expression for a short caption."""

    key: str
    label: str
    unit: str
    context: str


def display_text(value: str, unit: str) -> str:
    """Return a SQL expression that formats ``value`` for display, like ``12.5%``, ``104 min`` or ``12,345``."""
    if unit == "count":
        return f"format_number({value}, 0)"
    decimals, suffix = UNIT_FORMATS[unit]
    return f"{format_decimal_expr(value, decimals)} || {literal(suffix)}"


def _title_share_text_expr(count: str) -> str:
    return (
        f"{display_text(percent(count, 'total_titles'), 'percent')} || ' of all titles'"
    )


SCORECARD = {
    "Scale & Composition": (
        Kpi("total_titles", "Titles", "count", "'movies and series together'"),
        Kpi("movies", "Movies", "count", _title_share_text_expr("movies")),
        Kpi("tv_shows", "Series", "count", _title_share_text_expr("tv_shows")),
    ),
    "Growth": (
        Kpi(
            "added_latest_year",
            "Added in the last full year",
            "count",
            "'in ' || latest_year",
        ),
        Kpi(
            "yoy_growth",
            "Change in additions",
            "percent",
            "latest_year || ' against ' || (latest_year - 1)",
        ),
        Kpi(
            "additions_cagr",
            "Compound yearly growth",
            "percent",
            "start_year || ' to ' || latest_year",
        ),
    ),
    "Freshness & Age": (
        Kpi(
            "new_release_share",
            "Added while new",
            "percent",
            "'by the year after release'",
        ),
        Kpi("median_add_lag", "Typical wait", "years", "'from release to addition'"),
        Kpi("median_content_age", "Typical age", "years", "'in ' || as_of_year"),
    ),
    "Diversity & Reach": (
        Kpi("distinct_genres", "Genres", "count", "'with at least one title'"),
        Kpi("distinct_countries", "Countries", "count", "'named in the store'"),
        Kpi(
            "effective_genres",
            "Effective genres",
            "index",
            "'equal genres that would be as varied'",
        ),
        Kpi("top_genre_share", "Largest genre", "percent", "'of all genre links'"),
        Kpi(
            "international_share",
            "Made abroad",
            "percent",
            "'of titles whose country is known'",
        ),
    ),
    "Format": (
        Kpi(
            "median_movie_runtime",
            "Typical runtime",
            "minutes",
            "'of titles measured in minutes'",
        ),
        Kpi(
            "median_tv_seasons",
            "Typical seasons",
            "index",
            "'of titles measured in seasons'",
        ),
    ),
}

# User-facing KPI definitions for the published scorecard.
DESCRIPTIONS = {
    "total_titles": "The number of stored titles.",
    "movies": "The stored titles whose type is Movie.",
    "tv_shows": "All other stored titles.",
    "added_latest_year": "Additions in the year before the last one on record, which is taken as unfinished.",
    "yoy_growth": "Those additions against the calendar year before; 0 if that year had none.",
    "additions_cagr": f"The steady yearly rate from the first year of {GROWTH_START_THRESHOLD} additions to the last full one.",
    "new_release_share": "Of the dated titles, those added no later than the year after their release.",
    "median_add_lag": "The median of year added minus release year.",
    "median_content_age": "The last year on record minus the median release year, undated titles included.",
    "distinct_genres": "The genres that have a link, without the placeholder.",
    "distinct_countries": "The countries in the name table, linked or not, without the placeholder.",
    "effective_genres": "The exponential of the entropy of the genres' shares of all genre links.",
    "top_genre_share": "The links of the most linked genre as a share of all genre links.",
    "international_share": f"Of the titles with a known country, those not linked to {HOME_COUNTRY}.",
    "median_movie_runtime": "The median of all durations that are given in minutes.",
    "median_tv_seasons": "The median of all durations that are given in seasons.",
}

_NEW_RELEASE_SHARE = percent(
    total("n", where="lag <= 1"), total("n", where="lag IS NOT NULL")
)


def _weighted_median_expr(value: str) -> str:
    """Return a SQL expression for the exact median of ``value``, weighted by the title count ``n``."""
    return f"percentile({value}, 0.5, n)"


def composition(counts: DataFrame) -> DataFrame:
    """Count all titles, movies and TV shows (every title that is not a movie)."""
    movie_count = total("n", where="type = 'Movie'")
    return counts.agg(
        *aliased_columns(
            total_titles=total("n"),
            movies=movie_count,
            tv_shows=f"{total('n')} - {movie_count}",
        )
    )


def compute_growth(
    yearly_additions: DataFrame, start_threshold: int = GROWTH_START_THRESHOLD
) -> DataFrame:
    """Compute the last full year's additions, year-over-year growth and CAGR from ``count_yearly_additions``.

    The final year is treated as incomplete. The CAGR starts in the first year with at least ``start_threshold``
    additions. Lookups use the calendar year, not the row offset, because a year without additions has no row.
    """
    year_summary = yearly_additions.agg(
        *aliased_columns(
            latest_year="max(year_added) - 1",
            start_year=f"min(CASE WHEN titles_added >= {start_threshold} THEN year_added END)",
            added="map_from_entries(collect_list(struct(year_added, titles_added)))",
        )
    )
    counts = year_summary.select(
        "*",
        *aliased_columns(
            latest="CASE WHEN latest_year IS NOT NULL THEN coalesce(added[latest_year], 0) END",
            previous="added[latest_year - 1]",
            span="latest_year - start_year",
        ),
    )
    yoy_expr = percent("latest - previous", "previous")
    cagr_expr = "100 * (pow(latest / added[start_year], 1 / span) - 1)"
    return counts.selectExpr(
        "latest_year",
        "latest AS added_latest_year",
        f"CASE WHEN latest IS NOT NULL THEN coalesce({yoy_expr}, 0) END AS yoy_growth",
        "start_year",
        f"CASE WHEN span = 0 THEN 0 WHEN span > 0 THEN {cagr_expr} END AS additions_cagr",
    )


def freshness(counts: DataFrame) -> DataFrame:
    """Compute the new-release share, median lag from release to addition, and median content age."""
    return counts.selectExpr("*", f"{YEARS_TO_ADD} AS lag").agg(
        *aliased_columns(
            new_release_share=_NEW_RELEASE_SHARE,
            median_add_lag=_weighted_median_expr("lag"),
            as_of_year="max(year_added)",
            median_content_age=f"max(year_added) - {_weighted_median_expr('release_year')}",
        )
    )


def compute_diversity(store: Store, home_country: str = HOME_COUNTRY) -> DataFrame:
    """Compute genre and country counts, genre concentration, and the share of titles made without ``home_country``."""
    aggregations = aliased_columns(
        at_home=f"bool_or(country_name = {literal(home_country)})", n="1"
    )
    origins = (
        store.named_links(COUNTRY, known_only=True)
        .groupBy("show_id")
        .agg(*aggregations)
    )
    return compute_diversity_from_counts(
        count_links_by_name(store, GENRE), store.names(COUNTRY), origins
    )


def compute_diversity_from_counts(
    genre_counts: DataFrame, countries: DataFrame, origins: DataFrame
) -> DataFrame:
    """Compute the diversity KPIs from genre link counts, all country names, and title counts ``n`` by ``at_home``."""
    genre_metrics = genre_counts.agg(
        *aliased_columns(
            distinct_genres=f"count_if(genre_name != {literal(UNKNOWN)})",
            effective_genres=exp_entropy_expr("n_titles"),
            top_genre_share=percent("max(n_titles)", "sum(n_titles)"),
        )
    )
    countries = countries.agg(
        *aliased_columns(
            distinct_countries=f"count_if(country_name != {literal(UNKNOWN)})"
        )
    )
    international_share = origins.agg(
        *aliased_columns(
            international_share=f"coalesce({percent(total('n', 'NOT at_home'), 'sum(n)')}, 0)"
        )
    )
    return join_summaries(genre_metrics, countries, international_share).select(
        "distinct_genres",
        "distinct_countries",
        "effective_genres",
        "top_genre_share",
        "international_share",
    )


def compute_median_durations(counts: DataFrame) -> DataFrame:
    """Compute the median duration separately for titles measured in minutes and in seasons."""
    seasons = "CASE WHEN duration_unit = 'Seasons' THEN duration_value END"
    return counts.agg(
        *aliased_columns(
            median_movie_runtime=_weighted_median_expr(RUNTIME_MINUTES),
            median_tv_seasons=_weighted_median_expr(seasons),
        )
    )


def compute_kpis(store: Store, counts: DataFrame) -> DataFrame:
    """Return one row with a column per KPI, given the materialized output of ``count_titles_by``."""
    return compute_kpis_from_counts(counts, compute_diversity(store))


def compute_kpis_from_counts(counts: DataFrame, diversity: DataFrame) -> DataFrame:
    """Compute the KPI row from the outputs of ``count_titles_by`` and ``compute_diversity``."""
    yearly_additions = count_yearly_additions(counts, n="n")
    return join_summaries(
        composition(counts),
        compute_growth(yearly_additions),
        freshness(counts),
        diversity,
        compute_median_durations(counts),
    )


def scorecard(kpi_values: DataFrame) -> DataFrame:
    """Unpivot the output of ``compute_kpis`` to one row per KPI, with its position, category, label and display text."""
    ordered_kpis = [
        (category, kpi) for category, kpis in SCORECARD.items() for kpi in kpis
    ]
    return kpi_values.selectExpr(
        inline_rows_expr(
            {
                "kpi_key": literal(kpi.key),
                "kpi_no": str(kpi_no),
                "category": literal(category),
                "label": literal(kpi.label),
                "kpi_value": f"double({kpi.key})",
                "display_text": display_text(kpi.key, kpi.unit),
                "is_headline": str(kpi.key in HEADLINE_KPIS),
                "is_tile": str(kpi.key in TILE_KPIS),
                "unit": literal(kpi.unit),
                "context": kpi.context,
                "description": literal(DESCRIPTIONS[kpi.key]),
            }
            for kpi_no, (category, kpi) in enumerate(ordered_kpis, start=1)
        )
    )


def compute_kpis_by_country(store: Store) -> DataFrame:
    """Compute composition, freshness, format and genre diversity per country; a co-production counts in each."""
    country_titles = store.tags(COUNTRY, known_only=True).join(store.titles, "show_id")
    group_columns = aliased_columns(
        is_movie="type = 'Movie'", lag=YEARS_TO_ADD, runtime=RUNTIME_MINUTES
    )
    title_metrics = (
        country_titles.groupBy("country_name", *group_columns)
        .agg(*aliased_columns(n="count(*)"))
        .groupBy("country_name")
        .agg(
            *aliased_columns(
                n_titles="sum(n)",
                movie_share=percent(total("n", where="is_movie"), "sum(n)"),
                new_release_share=_NEW_RELEASE_SHARE,
                median_add_lag=_weighted_median_expr("lag"),
                median_movie_runtime=_weighted_median_expr("runtime"),
            )
        )
    )
    genre_metrics = (
        country_titles.join(store.tags(GENRE), "show_id")
        .groupBy("country_name", "genre_name")
        .agg(*aliased_columns(n="count(*)"))
        .groupBy("country_name")
        .agg(*aliased_columns(effective_genres=exp_entropy_expr("n")))
    )
    return join_summaries(title_metrics, genre_metrics, by=["country_name"])
