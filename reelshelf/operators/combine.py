"""Helpers for combining DataFrames with unions instead of joins."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from reelshelf.functions.formulas import literal, aliased_columns


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(
    label_column: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the DataFrames, prepending a ``label_column`` that holds each one's mapping key."""
    return union_by_name(
        df.selectExpr(f"{literal(label)} AS {label_column}", "*")
        for label, df in dfs_by_label.items()
    )


def join_summaries(*summaries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Combine the columns of summaries that each have a single row, or at most one row per ``by`` key.

    Equivalent to a full outer join, but needs only one shuffle regardless of the number of inputs.
    """
    unioned_df = union_by_name(summaries)
    aggregations = {
        column: f"first({column}, true)"
        for column in unioned_df.columns
        if column not in by
    }
    return unioned_df.groupBy(*by).agg(*aliased_columns(**aggregations))
