"""Session setup for operators that run this package's Python code on executors."""

import io
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

import reelshelf
from reelshelf.sources import files
from reelshelf.sources.workspace import get_shared_folder

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_LARGE_ROW_PARQUET_CONF = {
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.block.size": 8 << 20,
    "parquet.enable.dictionary": False,
}
_PACKAGE_ARCHIVE_NAME = "reelshelf-tasks.zip"
_SHIP_PACKAGE_LOCK = Lock()


def _ship_package(spark: SparkSession) -> None:
    """Ship the package source to the executors once. A zipped package was already shipped with the application."""
    package_dir = Path(reelshelf.__file__).parent
    sc = spark.sparkContext
    with _SHIP_PACKAGE_LOCK:
        if not package_dir.is_dir() or any(
            file.endswith(_PACKAGE_ARCHIVE_NAME) for file in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        archive_path = f"{get_shared_folder(spark)}/{_PACKAGE_ARCHIVE_NAME}"
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        files.create(spark, archive_path, buffer.getvalue())
        sc.addPyFile(files.get_qualified_uri(spark, archive_path))


def prepare_executors(spark: SparkSession) -> None:
    """Ship this package to the executors and cap Arrow batches at 4 MB, unless the session already sets a limit.

    A batch is copied several times on its way to Python, so Spark's larger default costs hundreds of MB per task.
    """
    _ship_package(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, 4 << 20)


@contextmanager
def _override_conf(
    spark: SparkSession, values: Mapping[str, int | bool]
) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def large_row_parquet_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that tunes Parquet writes for rows of about 1 MB each.

    By default, a writer buffers 100 rows before checking their size, and a reader loads thousands at a time.
    """
    return _override_conf(spark, _LARGE_ROW_PARQUET_CONF)
