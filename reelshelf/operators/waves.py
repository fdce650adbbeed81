"""Run high-fan-out steps in sequential batches (waves), so only one wave's intermediate data is on disk at a time."""

from collections.abc import Callable
from contextlib import ExitStack
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from reelshelf.operators.combine import union_by_name
from reelshelf.session import freeing_shuffles
from reelshelf.sources.workspace import PersistFn, scratch

# Fewer rows than this do not justify the overhead of a separate wave.
MIN_WAVE_ROWS = 2_500_000


def count_waves(n_rows: float, room: float) -> int:
    """Return the number of waves needed for ``n_rows``, given a capacity of ``room`` rows (at least ``MIN_WAVE_ROWS``)."""
    return max(ceil(n_rows / max(room, MIN_WAVE_ROWS)), 1)


def wave_id_expr(key: str, n_waves: int) -> str:
    """Return SQL that assigns each ``key`` to a wave, using a hash independent of those that partition rows within it."""
    return f"int(pmod(xxhash64('wave', {key}), {n_waves}))" if n_waves > 1 else "0"


def run_in_waves(
    spark: SparkSession,
    n_waves: int,
    step: Callable[[int, PersistFn], DataFrame],
    persist: PersistFn,
) -> DataFrame:
    """Persist and union each wave's ``step`` output, cleaning up shuffle files and temporary tables between waves."""
    results = []
    with freeing_shuffles(spark):
        for wave in range(n_waves):
            with scratch(spark) as persist_temp:
                results.append(persist(step(wave, persist_temp)))
    return union_by_name(results)


def fold_waves(
    initial_state: DataFrame,
    n_waves: int,
    step: Callable[[int, DataFrame], DataFrame],
    persist: PersistFn,
) -> DataFrame:
    """Apply ``step`` to the state once per wave and persist the result. Intermediate states are deleted once superseded."""
    spark = initial_state.sparkSession
    state = initial_state
    with freeing_shuffles(spark), ExitStack() as cleanup_stack:
        for wave in range(n_waves - 1):
            with cleanup_stack.pop_all():
                state = cleanup_stack.enter_context(scratch(spark))(step(wave, state))
        return persist(step(n_waves - 1, state))
