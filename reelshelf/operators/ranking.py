"""Deduplicate, rank and number rows without shuffling a whole table or group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id, row_number

from reelshelf.functions.formulas import identifier, aliased_columns
from reelshelf.sources.workspace import checkpoint, materialize

Order = Sequence[Column | str]

# monotonically_increasing_id stores the partition id above the lowest 33 bits.
PARTITION_ID_EXPR = "shiftright(position, 33)"


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], precedence: str, highest: bool = False
) -> DataFrame:
    """Keep the row with the lowest (or highest) ``precedence`` for each key, treating null keys as equal.

    Partial aggregation reduces a hot key to one row per input task before the shuffle. Each column is
    aggregated separately, so Spark can prune those unused downstream. Rows that tie must be identical.
    """
    agg_function = "max_by" if highest else "min_by"
    agg_exprs = {
        column: f"{agg_function}({identifier(column)}, {precedence})"
        for column in df.columns
        if column not in keys
    }
    deduplicated = (
        df.groupBy(*map(identifier, keys)).agg(*aliased_columns(**agg_exprs))
        if agg_exprs
        else df.distinct()
    )
    return deduplicated.selectExpr(*map(identifier, df.columns))


def top(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the top ``n`` rows, with ``rank`` as the first column."""
    top_rows = df.orderBy(*order_by).limit(max(n, 0))
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their ``rank``.

    For a small ``n``, Spark limits each group to ``n`` rows per task before the shuffle. Beyond the
    threshold for that optimization, a range sort distributes the groups across tasks instead.
    """
    if n < int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            "rank", row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
        )
    else:
        ranked = add_row_numbers(df, order_by, "rank", within=group_by)
    return ranked.filter(f"rank <= {n}").withColumn("rank", expr("int(rank)"))


def sort_rows(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-sort the rows and add a monotonically increasing ``position``, which may have gaps.

    Range bounds are sampled, so the result is checkpointed: every downstream reader, and every retry
    after the loss of an executor, sees the same positions.
    """
    return checkpoint(
        df.orderBy(*order_by).withColumn("position", monotonically_increasing_id())
    )


def positions_to_row_numbers(
    sorted_df: DataFrame, output_column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Convert the positions from ``sort_rows`` to consecutive row numbers, starting at 1 ``within`` each group.

    The rows must have been sorted by the group first. A row's number is its index within its partition
    plus the group's row count in earlier partitions, so only partition sizes pass through a window.
    """
    with_partition_id = sorted_df.withColumn("_part", expr(PARTITION_ID_EXPR))
    partition_stats = with_partition_id.groupBy(*within, "_part").agg(
        *aliased_columns(_size="count(*)", _last="max(position)")
    )
    running_total = F.sum("_size").over(Window.partitionBy(*within).orderBy("_part"))
    offsets = materialize(
        partition_stats.select(
            *within, "_part", (running_total - col("_last")).alias("_shift")
        )
    )
    numbered = with_partition_id.join(offsets, [*within, "_part"]).withColumn(
        output_column, expr("position + _shift")
    )
    return numbered.drop("position", "_part", "_shift")


def add_row_numbers(
    df: DataFrame, order_by: Order, output_column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add row numbers starting at 1 ``within`` each non-null group. ``order_by`` must define a total order."""
    return positions_to_row_numbers(
        sort_rows(df, [*within, *order_by]), output_column, within
    )
