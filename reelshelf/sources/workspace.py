"""Intermediate results persisted to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from reelshelf.sources import files
from reelshelf.sources.tables import TableFolder

PersistFn = Callable[..., DataFrame]

# The folder of the innermost ``temporary_tables`` block.
_SCOPED_FOLDER: ContextVar[str | None] = ContextVar("owner", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's subfolder of ``spark.checkpoint.dir``. Only a local session may go without the setting."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="reelshelf-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return f"{folder.rstrip('/')}/reelshelf-{context.applicationId}"


def _get_current_folder(spark: SparkSession) -> TableFolder:
    return TableFolder(spark, _SCOPED_FOLDER.get() or get_shared_folder(spark))


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage."""
    return f"{_get_current_folder(spark).path}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to a table on shared storage and return a DataFrame that reads it.

    Besides truncating the lineage, this gives Spark accurate size statistics: it broadcasts the table
    only if it is under the broadcast threshold, and otherwise shuffles it and splits skewed join keys.
    """
    return _get_current_folder(rows.sparkSession).write(
        f"rows-{uuid.uuid4().hex}", rows, partition_by
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage, preserving partitioning and sort order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scratch(spark: SparkSession) -> Iterator[PersistFn]:
    """Yield a function like ``materialize`` whose tables are deleted when the block exits."""
    with files.TempFolder(spark, get_shared_folder(spark)) as path:
        yield lambda rows, partition_by=(): TableFolder(spark, path).write(
            uuid.uuid4().hex, rows, partition_by
        )


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Scope ``materialize`` and ``new_folder_path`` to a folder deleted on exit, so results must not depend on it."""
    with files.TempFolder(spark, get_shared_folder(spark)) as path:
        token = _SCOPED_FOLDER.set(path)
        try:
            yield
        finally:
            _SCOPED_FOLDER.reset(token)


def leaves_only_its_result[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a job that publishes nothing so its result is materialized and its intermediate tables are deleted."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        folder = _get_current_folder(spark)
        with temporary_tables(spark):
            return folder.write(
                f"result-{uuid.uuid4().hex}", job(spark, *args, **kwargs)
            )

    return wrapper
