"""Column-level data profiling for tables with any schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, explode, expr, row_number, when
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from reelshelf.catalog import LIST_COLUMNS
from reelshelf.functions.formulas import (
    identifier,
    literal,
    aliased_columns,
    isin_expr,
    percent,
    inline_rows_expr,
    string_array_expr,
    total,
)
from reelshelf.functions.text import compact_shuffle_key, split_list_items
from reelshelf.operators.combine import join_summaries, union_by_name
from reelshelf.operators.ranking import top_n_per_group

# Display formatting for sample values.
SAMPLE_SEPARATOR = " · "
ELLIPSIS = "…"
NO_SAMPLES = "(all missing)"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    float_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (FloatType, DoubleType))
    ]
    return df.withColumns(
        {name: expr(f"nanvl({identifier(name)}, NULL)") for name in float_columns}
    )


def unpivot_cells(
    df: DataFrame, columns: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to one row per non-null cell: the ``carry`` columns, ``column_name`` and ``value_text``."""
    entries = [
        {"column_name": literal(name), "value_text": f"string({identifier(name)})"}
        for name in columns
    ]
    null_entries = [{"column_name": "string(NULL)", "value_text": "string(NULL)"}]
    return (
        nan_to_null(df)
        .selectExpr(*carry, inline_rows_expr(entries or null_entries))
        .filter("value_text IS NOT NULL")
    )


def items(df: DataFrame, columns: Sequence[str] = LIST_COLUMNS) -> DataFrame:
    """Explode the list ``columns`` present in ``df`` into ``column_name, value_text`` rows, keeping duplicates."""
    list_cells = unpivot_cells(
        df, [column for column in columns if column in df.columns]
    )
    return list_cells.select(
        "column_name", explode(split_list_items("value_text")).alias("value_text")
    )


def _comparison_key(field: StructField) -> Column:
    name = identifier(field.name)
    return (
        compact_shuffle_key(name)
        if isinstance(field.dataType, StringType)
        else col(name)
    )


def count_distinct_rows(df: DataFrame) -> DataFrame:
    """Return one row with ``n_distinct_rows``, comparing all columns with null-safe equality."""
    keys = nan_to_null(df).select(
        *(_comparison_key(field).alias(f"c{i}") for i, field in enumerate(df.schema))
    )
    return keys.distinct().agg(*aliased_columns(n_distinct_rows="count(*)"))


def overview(df: DataFrame, key: str = "show_id") -> DataFrame:
    """Return the table's row and column counts, and the number of duplicate rows and duplicate keys."""
    n_keys_expr = (
        f"count(DISTINCT struct({identifier(key)}))"
        if key in df.columns
        else "bigint(NULL)"
    )
    counts = join_summaries(
        df.agg(*aliased_columns(n_rows="count(*)", n_keys=n_keys_expr)),
        count_distinct_rows(df),
    )
    return counts.selectExpr(
        "n_rows",
        f"{len(df.columns)} AS n_columns",
        "n_rows - n_distinct_rows AS duplicate_rows",
        f"n_rows - n_keys AS {identifier('duplicate_' + key)}",
    )


def count_non_nulls(df: DataFrame) -> DataFrame:
    """Return ``column_name, data_type, n_rows, n_filled`` for each column, in one pass without shuffling input rows."""
    count_exprs = {
        f"c{i}": f"count({identifier(name)})" for i, name in enumerate(df.columns)
    }
    unpivot_expr = inline_rows_expr(
        {
            "column_name": literal(name),
            "data_type": literal(dtype),
            "n_rows": "n_rows",
            "n_filled": count_column,
        }
        for (name, dtype), count_column in zip(df.dtypes, count_exprs)
    )
    return (
        nan_to_null(df)
        .agg(*aliased_columns(n_rows="count(*)", **count_exprs))
        .selectExpr(unpivot_expr)
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Extend ``count_non_nulls`` with ``n_nulls``, ``null_pct`` and, for columns that have nulls, ``missing_rank``."""
    missing_rank = row_number().over(Window.orderBy("n_filled", "column_name"))
    return count_non_nulls(df).select(
        "*",
        *aliased_columns(
            n_nulls="n_rows - n_filled",
            null_pct=f"bround({percent('n_rows - n_filled', 'n_rows')}, 2)",
        ),
        when(expr("n_filled < n_rows"), missing_rank).alias("missing_rank"),
    )


def missing_report(counts: DataFrame) -> DataFrame:
    """List the columns that have nulls, most nulls first, from the output of ``count_nulls`` or ``profile_columns``."""
    incomplete = counts.filter("n_nulls > 0").select(
        "missing_rank", "column_name", "n_nulls", "null_pct"
    )
    return incomplete.orderBy("missing_rank")


def profile_columns(
    df: DataFrame, order_by: str = "row_no", n_samples: int = 3, max_width: int = 40
) -> DataFrame:
    """Compute null counts, distinct counts and sample values for every column except ``order_by``.

    Samples are the first distinct values by ``order_by``, or in storage order if there is no such column.
    For long strings, only the hash and the truncated display text are shuffled.
    """
    columns = [column for column in df.columns if column != order_by]
    position_expr = (
        identifier(order_by)
        if order_by in df.columns
        else "monotonically_increasing_id()"
    )
    display_expr = f"if(length(value_text) > {max_width}, left(value_text, {max_width - 1}) || {literal(ELLIPSIS)}, value_text)"
    digest_expr = f"CASE WHEN length(value_text) > {max_width} THEN unhex(sha2(value_text, 256)) END"
    distinct_values = (
        unpivot_cells(df, columns, carry=[f"{position_expr} AS position"])
        .groupBy(
            "column_name", *aliased_columns(shown=display_expr, digest=digest_expr)
        )
        .agg(*aliased_columns(first_seen="min(position)"))
    )
    distinct_counts = distinct_values.groupBy("column_name").agg(
        *aliased_columns(n_unique="count(first_seen)")
    )
    samples_expr = f"array_join(sort_array(collect_list(struct(rank, shown))).shown, {literal(SAMPLE_SEPARATOR)})"
    first_values = top_n_per_group(
        distinct_values, ["column_name"], ["first_seen"], n_samples
    )
    samples = first_values.groupBy("column_name").agg(
        *aliased_columns(sample_values=samples_expr)
    )
    return join_summaries(
        count_nulls(df.drop(order_by)), distinct_counts, samples, by=["column_name"]
    ).selectExpr(
        "column_name",
        "data_type",
        "n_filled",
        "n_nulls",
        "null_pct",
        "coalesce(n_unique, 0) AS n_unique",
        f"bround({percent('coalesce(n_unique, 0)', 'n_rows')}, 2) AS unique_pct",
        "missing_rank",
        f"coalesce(sample_values, {literal(NO_SAMPLES)}) AS sample_values",
    )


def value_counts(
    df: DataFrame, list_columns: Sequence[str] = LIST_COLUMNS
) -> DataFrame:
    """Return ``column_name, value_text, n_mentions`` for every value, counting ``list_columns`` by item."""
    scalar_values = unpivot_cells(
        df, [column for column in df.columns if column not in list_columns]
    )
    mentions = union_by_name([scalar_values, items(df, list_columns)])
    return mentions.groupBy("column_name", "value_text").agg(
        *aliased_columns(n_mentions="count(*)")
    )


def top_values(counts: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most frequent values of each column from the output of ``value_counts``."""
    ranked = top_n_per_group(
        counts, ["column_name"], [desc("n_mentions"), "value_text"], n
    )
    return ranked.select("column_name", "rank", "value_text", "n_mentions")


def multi_value_breakdown(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count distinct items and total mentions for each of the list ``columns`` in ``value_counts``, including zeros."""
    placeholder_rows = counts.sparkSession.sql(
        f"SELECT explode({string_array_expr(columns)}) AS column_name"
    )
    return (
        union_by_name(
            [counts.filter(isin_expr("column_name", columns)), placeholder_rows]
        )
        .groupBy("column_name")
        .agg(
            *aliased_columns(
                distinct_individual_values="count(value_text)",
                total_mentions=total("n_mentions"),
            )
        )
    )
