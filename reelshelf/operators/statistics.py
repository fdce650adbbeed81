"""Descriptive statistics with exact quantiles.

Years and durations have low cardinality, so rows are first aggregated into value counts.
Quantiles, outlier bounds and histogram bins are computed from those counts rather than from the rows.
"""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from reelshelf.catalog import GENRE
from reelshelf.functions.formulas import (
    identifier,
    literal,
    aliased_columns,
    percent,
    inline_rows_expr,
    total,
)
from reelshelf.operators.analytics import count_yearly_additions
from reelshelf.operators.combine import join_summaries
from reelshelf.sources.store import Store
from reelshelf.sources.workspace import materialize

NUMERIC_COLUMNS = ("release_year", "year_added", "duration_value")
CORRELATION_COLUMNS = {
    "release_year": "release_year",
    "year_added": "year_added",
    "runtime_min": "duration_value",
}
IQR_MULTIPLIER = 1.5
PEAK_YEAR_EXPR = "min_by(year_added, struct(-titles_added, year_added))"

_QUARTILES_EXPR = "percentile(value, array(0.25, 0.5, 0.75), n)"
_QUARTILE_COLUMN_EXPRS = (
    "quartiles[0] AS q1",
    "quartiles[1] AS median_value",
    "quartiles[2] AS q3",
)


def _count_values(df: DataFrame, column: str, *group_columns: str) -> DataFrame:
    """Return the row count ``n`` for each non-null ``value`` of the column, per group."""
    values = df.selectExpr(*group_columns, f"{identifier(column)} AS value").filter(
        "value IS NOT NULL"
    )
    return values.groupBy(*group_columns, "value").agg(*aliased_columns(n="count(*)"))


def _with_outlier_bounds(quartiles: DataFrame, iqr_multiplier: float) -> DataFrame:
    iqr_df = quartiles.selectExpr(
        "*", *_QUARTILE_COLUMN_EXPRS, "quartiles[2] - quartiles[0] AS iqr"
    )
    return iqr_df.selectExpr(
        "*",
        f"q1 - {iqr_multiplier} * iqr AS lower_bound",
        f"q3 + {iqr_multiplier} * iqr AS upper_bound",
    )


def get_titles_with_runtime(titles: DataFrame) -> DataFrame:
    """Return titles with a known duration in minutes, renaming ``duration_value`` to ``runtime_min``."""
    titles_with_runtime = titles.filter(
        "duration_unit = 'Minutes' AND duration_value IS NOT NULL"
    )
    return titles_with_runtime.withColumnRenamed("duration_value", "runtime_min")


def numeric_summary(
    df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and quartiles of each column."""
    agg_functions = dict(
        n_values="count",
        mean_value="avg",
        std_value="stddev_samp",
        min_value="min",
        max_value="max",
    )
    value_exprs = {
        literal(column): f"double({identifier(column)})" for column in columns
    }
    basic_stats = df.selectExpr(
        inline_rows_expr(
            {
                "column_name": name,
                **{
                    stat: f"{function}({expr})"
                    for stat, function in agg_functions.items()
                },
            }
            for name, expr in value_exprs.items()
        )
    )
    unpivoted_df = df.selectExpr(
        inline_rows_expr(
            {"column_name": name, "value": expr} for name, expr in value_exprs.items()
        )
    )
    quartiles = (
        _count_values(unpivoted_df, "value", "column_name")
        .groupBy("column_name")
        .agg(*aliased_columns(quartiles=_QUARTILES_EXPR))
    )
    return join_summaries(basic_stats, quartiles, by=["column_name"]).selectExpr(
        "column_name",
        "n_values",
        "mean_value",
        "std_value",
        "min_value",
        *_QUARTILE_COLUMN_EXPRS,
        "max_value",
    )


def runtime_outliers(
    titles: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return one row with the runtime quartiles, IQR bounds and number of runtimes strictly outside the bounds."""
    counts = _count_values(get_titles_with_runtime(titles), "runtime_min")
    counts_with_bounds = _with_outlier_bounds(
        counts.selectExpr("*", f"{_QUARTILES_EXPR} OVER () AS quartiles"),
        iqr_multiplier,
    )
    constant_columns = ("q1", "median_value", "q3", "iqr", "lower_bound", "upper_bound")
    return counts_with_bounds.agg(
        *aliased_columns(
            n_movies=total("n"),
            **{column: f"first({column})" for column in constant_columns},
            n_outliers=total(
                "n", where="value NOT BETWEEN lower_bound AND upper_bound"
            ),
            min_value="double(min(value))",
            max_value="double(max(value))",
        )
    )


def find_runtime_outliers_by_genre(
    store: Store, iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return each title-genre pair whose runtime is strictly outside the genre's IQR bounds."""
    runtimes = get_titles_with_runtime(store.titles).join(store.tags(GENRE), "show_id")
    counts = _count_values(runtimes, "runtime_min", "genre_name")
    quartiles = counts.groupBy("genre_name").agg(
        *aliased_columns(quartiles=_QUARTILES_EXPR)
    )
    bounds = materialize(
        _with_outlier_bounds(quartiles, iqr_multiplier).select(
            "genre_name", "lower_bound", "upper_bound"
        )
    )
    return (
        runtimes.join(bounds, "genre_name")
        .filter("runtime_min NOT BETWEEN lower_bound AND upper_bound")
        .select(
            "genre_name",
            "show_id",
            "title",
            "runtime_min",
            "lower_bound",
            "upper_bound",
        )
    )


def correlation_matrix(df: DataFrame, variables: Mapping[str, str]) -> DataFrame:
    """Compute the Pearson correlation for each ordered pair of ``variables`` (name to SQL expression).

    Nulls are dropped pairwise. The coefficient is derived from co-moments because ``corr`` raises an error
    on a constant column.
    """
    entries = []
    for (name_a, expr_a), (name_b, expr_b) in product(variables.items(), repeat=2):
        pair = ", ".join(sorted((expr_a, expr_b)))
        correlation_expr = (
            f"try_divide(regr_sxy({pair}), sqrt(regr_sxx({pair}) * regr_syy({pair})))"
        )
        entries.append(
            {
                "column_a": literal(name_a),
                "column_b": literal(name_b),
                "n_pairs": f"regr_count({pair})",
                "correlation": f"bround({correlation_expr}, 2)",
            }
        )
    return df.selectExpr(inline_rows_expr(entries))


def compute_runtime_correlations(titles: DataFrame) -> DataFrame:
    """Correlate release year, year added and runtime for titles measured in minutes."""
    return correlation_matrix(
        titles.filter("duration_unit = 'Minutes'"), CORRELATION_COLUMNS
    )


def release_year_histogram(titles: DataFrame) -> DataFrame:
    """Count titles per release year from the earliest to the latest, filling missing years with zero."""
    gaps = _count_values(titles, "release_year").selectExpr(
        "*", "lead(value) OVER (ORDER BY value) - 1 AS gap_end"
    )
    years = gaps.selectExpr(
        "*", "explode(sequence(value, coalesce(gap_end, value))) AS release_year"
    )
    return years.selectExpr(
        "release_year", "if(release_year = value, n, 0) AS n_titles"
    )


def compute_histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Count rows in equal-width bins from the column's minimum to its maximum, which the last bin includes.

    Integral columns are binned with integer arithmetic to avoid rounding errors at bin edges.
    A constant column produces a single bin.
    """
    is_integral = isinstance(df.schema[column].dataType, IntegralType)
    bin_index_expr = (
        "(bigint(value) - lo) * bins div span"
        if is_integral
        else "floor((value - lo) * bins / span)"
    )
    return (
        _count_values(df, column)
        .selectExpr(
            "*",
            "min(value) OVER () AS lo",
            "max(value) OVER () + 0L - min(value) OVER () AS span",
        )
        .selectExpr("*", f"if(span = 0, 1, {bins}) AS bins")
        .groupBy(
            "lo",
            "span",
            "bins",
            *aliased_columns(
                bin_no=f"if(span = 0, 1, int(least({bin_index_expr} + 1, bins)))"
            ),
        )
        .agg(*aliased_columns(n="sum(n)"))
        .groupBy("lo", "span", "bins")
        .agg(
            *aliased_columns(filled="map_from_entries(collect_list(struct(bin_no, n)))")
        )
        .selectExpr("*", "explode(sequence(1, bins)) AS bin_no")
        .selectExpr(
            "bin_no",
            "double(lo + (bin_no - 1) * span / bins) AS bin_start",
            "double(lo + bin_no * span / bins) AS bin_end",
            "coalesce(filled[bin_no], 0) AS n_titles",
        )
    )


def runtime_histogram(titles: DataFrame, bins: int = 40) -> DataFrame:
    """Compute the histogram of runtimes in minutes."""
    return compute_histogram(get_titles_with_runtime(titles), "runtime_min", bins)


def summarize_catalog(titles: DataFrame) -> DataFrame:
    """Return one row with title counts and shares, peak year of additions, median runtime and outlier count."""
    type_counts = titles.agg(
        *aliased_columns(n_titles="count(*)", n_movies="count_if(type = 'Movie')")
    )
    peak_year = count_yearly_additions(titles).agg(
        *aliased_columns(peak_year=PEAK_YEAR_EXPR)
    )
    return join_summaries(
        type_counts,
        peak_year,
        runtime_outliers(titles).select("median_value", "n_outliers"),
    ).selectExpr(
        "n_titles",
        "n_movies",
        "n_titles - n_movies AS n_shows",
        f"bround({percent('n_movies', 'n_titles')}, 1) AS movie_pct",
        f"bround({percent('n_titles - n_movies', 'n_titles')}, 1) AS show_pct",
        "peak_year",
        "median_value AS median_runtime",
        "n_outliers AS n_runtime_outliers",
    )
