"""File operations that the DataFrame API does not provide, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Collection
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession

# Paths generated by this process and not yet removed. Nothing outside these paths is ever deleted.
_OWNED_PATHS: set[str] = set()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


class FileStatus(NamedTuple):
    uri: str
    is_folder: bool
    n_bytes: int
    changed_at: int


def get_status(spark: SparkSession, path: str) -> FileStatus:
    """Return the file system metadata for ``path``, which must exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"There is nothing at {path}.")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return FileStatus(
        get_qualified_uri(spark, path),
        status.isDirectory(),
        status.getLen(),
        status.getModificationTime(),
    )


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves the same way in other libraries and on executors."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def get_qualified_path(spark: SparkSession, path: str) -> str:
    """Like ``get_qualified_uri``, but without percent-encoding, which is the form Spark expects."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


class DiskUsage(NamedTuple):
    n_files: int
    n_bytes: int


def get_disk_usage(spark: SparkSession, path: str) -> DiskUsage:
    """Return the recursive file count and total size of ``path``, or zeros if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return DiskUsage(0, 0)
    summary = fs.getContentSummary(hadoop_path)
    return DiskUsage(summary.getFileCount(), summary.getLength())


def read(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def create(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file, failing if it exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it exists."""
    create(spark, path, b"")


def new_owned_path(parent: str, prefix: str) -> str:
    """Generate a unique path under ``parent`` and register it as safe for ``remove_owned_path`` to delete."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    _OWNED_PATHS.add(path)
    return path


def remove_owned_path(
    spark: SparkSession, path: str, sparing: Collection[str] = ()
) -> bool:
    """Delete a path from ``new_owned_path``, except the entries in ``sparing``. Skip other paths and return False."""
    if path not in _OWNED_PATHS:
        return False
    for path_to_delete in (
        [f"{path}/{name}" for name in list_names(spark, path) if name not in sparing]
        if sparing
        else [path]
    ):
        fs, hadoop_path = _get_fs_and_path(spark, path_to_delete)
        fs.delete(hadoop_path, True)
        _OWNED_PATHS.discard(path_to_delete)
    return True


class TempFolder:
    """Context manager for a uniquely named temporary directory that is deleted on exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self._path = new_owned_path(parent, "scratch")

    def __enter__(self) -> str:
        return self._path

    def __exit__(self, *error) -> None:
        remove_owned_path(self._spark, self._path)
