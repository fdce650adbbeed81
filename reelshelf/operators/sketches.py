"""Approximate aggregations with mergeable sketches: each task shuffles a few kilobytes, not its distinct values."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

from reelshelf.catalog import ACTOR, COUNTRY, GENRE, LIST_COLUMNS
from reelshelf.functions.formulas import literal, aliased_columns, inline_rows_expr
from reelshelf.operators.combine import union_with_label, union_by_name
from reelshelf.operators.profiling import unpivot_cells, items
from reelshelf.operators.statistics import get_titles_with_runtime
from reelshelf.sources.store import Store

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
HLL_BITS = 14


def estimate_column_cardinality(
    df: DataFrame, list_columns: Sequence[str] = LIST_COLUMNS
) -> DataFrame:
    """Compute exact value counts and approximate distinct counts per column, at ``cell`` and list ``item`` grain."""
    columns_by_grain = {
        "cell": df.columns,
        "item": [column for column in list_columns if column in df.columns],
    }
    values = union_with_label(
        "grain",
        {
            "cell": unpivot_cells(df, columns_by_grain["cell"]),
            "item": items(df, columns_by_grain["item"]),
        },
    )
    placeholder_rows_expr = inline_rows_expr(
        {"column_name": literal(column), "grain": literal(grain)}
        for grain in columns_by_grain
        for column in columns_by_grain[grain]
    )
    # Hash the values first, because the sketch ignores empty strings.
    hashed = values.selectExpr("column_name", "grain", "xxhash64(value_text) AS hash")
    return (
        union_by_name([hashed, df.sparkSession.sql(f"SELECT {placeholder_rows_expr}")])
        .groupBy("column_name", "grain")
        .agg(
            *aliased_columns(
                n_values="count(hash)",
                approx_distinct=f"hll_sketch_estimate(hll_sketch_agg(hash, {HLL_BITS}))",
            )
        )
    )


def find_heavy_hitters(
    df: DataFrame, list_columns: Sequence[str] = LIST_COLUMNS, share: float = 0.002
) -> DataFrame:
    """Find the heavy hitters of each list column in a single pass.

    Every name with at least ``share`` of its column's mentions is returned, and none with less than half of that.
    The sketch is sized for an error below a quarter of ``share``, and the threshold is midway between the two bounds.
    """
    threshold = 0.75 * share
    top_k_expr = f"approx_top_k(value_text, {ceil(2 / share)}, {ceil(16 / share)})"
    return (
        items(df, list_columns)
        .groupBy("column_name")
        .agg(*aliased_columns(total_mentions="count(*)", leaders=top_k_expr))
        .selectExpr(
            "column_name",
            "inline(leaders) AS (name, approx_mentions)",
            "total_mentions",
        )
        .filter(f"approx_mentions >= {threshold} * total_mentions")
    )


def estimate_actor_reach(store: Store) -> DataFrame:
    """Count credits per year added, with approximate yearly and cumulative counts of distinct actors."""
    credits = store.links_with_names(ACTOR, "left_semi", known_only=True)
    yearly_sketches = (
        credits.join(store.titles.filter("year_added IS NOT NULL"), "show_id")
        .groupBy("year_added")
        .agg(
            *aliased_columns(
                n_credits="count(*)", actors=f"hll_sketch_agg(actor_id, {HLL_BITS})"
            )
        )
    )
    return yearly_sketches.selectExpr(
        "year_added",
        "n_credits",
        "hll_sketch_estimate(actors) AS approx_actors",
        "hll_sketch_estimate(hll_union_agg(actors) OVER (ORDER BY year_added)) AS approx_actors_to_date",
    )


def estimate_runtime_quartiles(store: Store, rank_error: float = 0.001) -> DataFrame:
    """Estimate runtime quartiles per country and genre, with a relative rank error of at most ``rank_error``."""
    quartiles_expr = f"percentile_approx(runtime_min, array(0.25, 0.5, 0.75), {ceil(1 / rank_error)})"
    return (
        get_titles_with_runtime(store.titles)
        .join(store.tags(COUNTRY, known_only=True), "show_id")
        .join(store.tags(GENRE), "show_id")
        .groupBy("country_name", "genre_name")
        .agg(*aliased_columns(n_movies="count(*)", q=quartiles_expr))
        .selectExpr(
            "country_name",
            "genre_name",
            "n_movies",
            "q[0] AS q1",
            "q[1] AS median_value",
            "q[2] AS q3",
        )
    )
