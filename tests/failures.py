"""Fault injection helpers that simulate executor loss and interrupted runs in local mode."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.sql import SparkSession

from reelshelf.sources.tables import TableFolder


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all cached blocks and unregister all shuffle outputs, as if their executors had been lost."""
    spark_env = spark.sparkContext._jsc.sc().env()
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@contextmanager
def stopping_at(table: str, n_skipped: int = 0) -> Iterator[None]:
    """Fail writes to ``table`` after the first ``n_skipped``, and assert that the block raises ``InterruptedError``."""
    original_write = TableFolder.write
    attempts = count()

    def write_or_fail(folder: TableFolder, name: str, *args, **kwargs):
        if name == table and next(attempts) >= n_skipped:
            raise InterruptedError(table)
        return original_write(folder, name, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableFolder, "write", write_or_fail)
        yield
