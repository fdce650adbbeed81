"""Skew-aware joins for data in which a few hot keys may hold most of the rows."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from reelshelf.operators.combine import union_by_name
from reelshelf.sources.workspace import materialize

# Together these limit the broadcast in ``lookup_join`` to about 50 MB.
MAX_HOT_KEYS = 250_000
MAX_TEXT_BYTES = 160

ROWS_PER_TILE = 1_000
ROWS_PER_SALT = 10_000
ROWS_PER_PARTITION = 500_000
HOT_KEY_THRESHOLD = 100_000


def compute_num_partitions(
    spark: SparkSession, n_rows: int, rows_per_partition: int
) -> int:
    """Return enough partitions to average at most ``rows_per_partition`` rows each and keep the cores busy."""
    min_partitions = min(
        2 * spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return max(ceil(n_rows / rows_per_partition), min_partitions)


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    size: str,
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Inner join ``rows`` to a materialized ``lookup_df`` of per-key aggregates, with row counts in column ``size``.

    Up to ``max_hot_keys`` of the most frequent keys are broadcast, so their rows are not shuffled.
    The remaining keys use a shuffle join, and none of them holds more than ``2 / max_hot_keys`` of the rows.
    """
    return union_by_name(lookup_join_parts(rows, lookup_df, key, size, max_hot_keys))


def lookup_join_parts(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    size: str,
    max_hot_keys: int = MAX_HOT_KEYS,
) -> list[DataFrame]:
    """Return the parts of ``lookup_join`` before the union: the broadcast join, then the shuffle join if needed."""
    byte_length_exprs = (
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in lookup_df.dtypes
        if dtype in ("string", "binary")
    )
    magnitude_expr = f"if({' + '.join(byte_length_exprs) or 0} <= {MAX_TEXT_BYTES}, length(bin({size})), 0)"
    key_counts = dict(lookup_df.groupBy(expr(magnitude_expr)).count().collect())
    min_magnitude = next(
        m
        for m in count(1)
        if sum(n for magnitude, n in key_counts.items() if magnitude >= m)
        <= max_hot_keys
    )
    hot_lookup_df = broadcast(lookup_df.filter(f"{magnitude_expr} >= {min_magnitude}"))
    if all(m >= min_magnitude for m in key_counts):
        return [rows.join(hot_lookup_df, key)]
    return [
        rows.join(hot_lookup_df, key),
        rows.join(hot_lookup_df, key, "left_anti").join(lookup_df, key),
    ]


def find_hot_keys(
    rows: DataFrame, key: str, n_rows: int, hot_rows: int = HOT_KEY_THRESHOLD
) -> DataFrame | None:
    """Return up to ``MAX_HOT_KEYS`` keys with more than ``hot_rows`` rows, marked for broadcast, or None if none."""
    hot_keys = (
        rows.groupBy(key)
        .count()
        .filter(f"count > {max(hot_rows, n_rows // MAX_HOT_KEYS)}")
        .select(key)
    )
    return None if hot_keys.isEmpty() else broadcast(materialize(hot_keys))


@contextmanager
def repeated_join(
    rows: DataFrame, key: str, hot_rows: int = HOT_KEY_THRESHOLD
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins the materialized ``rows`` to a narrow per-key lookup table, for use in a loop.

    The rows are partitioned, sorted and cached once, so each call shuffles only the lookup table.
    Keys with more than ``hot_rows`` rows, at most ``MAX_HOT_KEYS`` of them, use a broadcast join instead.
    If an executor is lost, its cached partitions are recomputed from the materialized rows.
    """
    spark, n_rows = rows.sparkSession, rows.count()
    hot_keys = find_hot_keys(rows, key, n_rows, hot_rows)

    # Adaptive query execution does not coalesce small cached partitions, so derive their number from the row count.
    target_partitions = max(
        spark.sparkContext.defaultParallelism, n_rows // ROWS_PER_PARTITION
    )
    n_partitions = min(
        target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    cold_df = rows if hot_keys is None else rows.join(hot_keys, key, "left_anti")
    cold_df = cold_df.repartition(n_partitions, key).sortWithinPartitions(key).persist()

    def join_lookup(lookup_df: DataFrame) -> DataFrame:
        joined_df = cold_df.join(
            lookup_df.repartition(n_partitions, key).hint("merge"), key
        )
        return (
            joined_df
            if hot_keys is None
            else joined_df.unionByName(
                rows.join(broadcast(lookup_df.join(hot_keys, key)), key)
            )
        )

    try:
        yield join_lookup
    finally:
        cold_df.unpersist()


def salted_join(
    rows: DataFrame,
    other_df: DataFrame,
    key: str,
    size: str,
    salt_by: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a salted many-to-many inner join on ``key``.

    On both sides, column ``size`` must hold the key's row count in ``rows``. A hot key's rows are split into
    salt buckets of bounded size by a hash of ``salt_by``, and its rows in ``other_df`` are replicated to each bucket.
    """
    n_salts_expr = f"ceil({size} / {rows_per_salt})"
    salted_df = rows.selectExpr(
        "*", f"pmod(xxhash64({salt_by}), {n_salts_expr}) AS _salt"
    )
    replicated_df = other_df.selectExpr(
        "*", f"explode(sequence(0L, {n_salts_expr} - 1)) AS _salt"
    ).drop(size)
    return salted_df.join(replicated_df, [key, "_salt"]).drop("_salt")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    size: str,
    salt_by: tuple[str, str],
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Run a many-to-many inner join on ``key``, salting both sides.

    On both sides, column ``size`` must hold the key's row count. A hot key's output is split into a grid.
    Hashes of ``salt_by`` assign each left row to a grid row and each right row to a grid column. Each is
    replicated along the other axis, so every pair is joined in exactly one tile of bounded size.
    """
    n_tiles_expr = f"ceil({size} / {rows_per_tile})"

    def assign_tiles(
        df: DataFrame, hash_expr: str, salt_column: str, replica_column: str
    ) -> DataFrame:
        return df.selectExpr(
            "*",
            f"pmod(xxhash64({hash_expr}), {n_tiles_expr}) AS {salt_column}",
            f"explode(sequence(0L, {n_tiles_expr} - 1)) AS {replica_column}",
        ).drop(size)

    tiled_left = assign_tiles(left, salt_by[0], "_line", "_column")
    tiled_right = assign_tiles(right, salt_by[1], "_column", "_line")
    return tiled_left.join(tiled_right.hint("merge"), [key, "_line", "_column"]).drop(
        "_line", "_column"
    )
