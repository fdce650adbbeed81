"""Stream binary files between tasks and shared storage, for formats that have no Spark data source."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from reelshelf.llm.arrays import Batches, split_batches
from reelshelf.sources import files
from reelshelf.sources.workspace import materialize

FILE_BYTES = 256 << 20

# Takes a record batch and yields each row's id with its encoded byte chunks.
BatchEncoder = Callable[[pa.RecordBatch], Iterator[tuple[int | None, Iterable[bytes]]]]


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file returned by ``list_files`` for random-access reads."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path`` (as a URI) and ``length`` of the non-hidden, non-empty files in a directory or glob pattern."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("_metadata.file_path AS path", "length")
    )


def write_files(
    df: DataFrame,
    encode: BatchEncoder,
    output_dir: str,
    suffix: str,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write rows to files of about ``file_bytes`` in a new directory, and return each ``file`` with its ordered ``ids``.

    Each task attempt writes its own hidden temporary files. Only files from attempts that Spark accepted are then
    committed by renaming, so failed or retried tasks leave nothing visible to readers. ``_SUCCESS`` marks completion.
    """
    spark = df.sparkSession
    if files.exists(spark, output_dir):
        raise FileExistsError(f"{output_dir} exists already.")
    uri = files.get_qualified_uri(spark, output_dir)

    def write_partition(batches: Batches) -> Batches:
        file_system, root = _resolve_filesystem(uri)
        file_system.create_dir(root)
        encoded_rows = chain.from_iterable(map(encode, split_batches(batches)))
        for file_idx, first_row in enumerate(encoded_rows):
            temp_name, ids = f"_{uuid.uuid4().hex}", []
            with file_system.open_output_stream(
                f"{root}/{temp_name}", compression=None, buffer_size=1 << 20
            ) as stream:
                for row_id, chunks in chain([first_row], encoded_rows):
                    ids.append(row_id)
                    stream.writelines(chunks)
                    if stream.tell() + 8 * len(ids) >= file_bytes:
                        break
            file_name = (
                f"part-{TaskContext.get().partitionId():06d}-{file_idx:04d}{suffix}"
            )
            yield pa.record_batch(
                {
                    "draft": [temp_name],
                    "file": [file_name],
                    "ids": pa.array([ids], pa.list_(pa.int64())),
                }
            )

    def commit_files(batches: Batches) -> Batches:
        file_system, root = _resolve_filesystem(uri)
        for batch in batches:
            for row in batch.to_pylist():
                if (
                    file_system.get_file_info(f"{root}/{row['file']}").type
                    == FileType.NotFound
                ):
                    file_system.move(f"{root}/{row['draft']}", f"{root}/{row['file']}")
            yield batch

    manifest = materialize(
        df.mapInArrow(write_partition, "draft string, file string, ids array<long>")
    )
    manifest.select("draft", "file").mapInArrow(
        commit_files, "draft string, file string"
    ).count()
    files.touch(spark, f"{output_dir}/_SUCCESS")
    return manifest.drop("draft")
