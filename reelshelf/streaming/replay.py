"""Replay a stored table as a stream, to backfill a streaming job or test it on known data."""

from hashlib import sha256
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reelshelf.sources import files
from reelshelf.sources.tables import TableFolder
from reelshelf.sources.versions import Versions

DEFAULT_N_BATCHES = 3
MAX_BATCH_BYTES = 16 << 30


def _pin_source(staging: Versions, source: str) -> None:
    """Record ``source`` on the first run and raise if it later changes, as checkpoints track only file names."""
    source_hash = sha256(source.encode()).hexdigest()
    marker_dir = f"{staging.path}/_source"
    recorded_hashes = files.list_names(staging.spark, marker_dir)
    if not recorded_hashes:
        files.touch(staging.spark, f"{marker_dir}/{source_hash}")
    elif recorded_hashes != [source_hash]:
        raise RuntimeError(
            f"This stream did not begin with {source}. Resuming it could lose or double rows."
        )


def replay_as_stream(
    folder: TableFolder,
    table: str,
    schema: StructType,
    staging: Versions,
    batches: int = DEFAULT_N_BATCHES,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read the table as a file stream of about ``batches`` micro-batches, or more if they would exceed ``batch_bytes``.

    A table stored as a folder is streamed in place, so a resumed job processes only newly added files.
    A single-file table cannot be appended to. It is partitioned into ``staging`` once and must not change afterwards.
    """
    spark = folder.spark
    status = files.get_status(folder.spark, folder.path_of(table))
    if status.is_folder:
        _pin_source(staging, f"the folder {status.uri}")
    else:
        _pin_source(
            staging,
            f"the file {status.uri} of {status.n_bytes} bytes, changed at {status.changed_at}",
        )
        if staging.current() is None:
            with staging.new() as version:
                partitioned_df = folder.read(table, schema).selectExpr(
                    "*", f"pmod(hash({schema.names[0]}), {batches}) AS part"
                )
                version.write(table, partitioned_df, partition_by=["part"])
        folder = staging.current()
    files_df = spark.read.format("binaryFile").load(
        folder.path_of(table), recursiveFileLookup=True
    )
    n_files, max_file_bytes = files_df.selectExpr(
        "count(*)", "coalesce(max(length), 1)"
    ).first()
    files_per_batch = max(
        min(ceil(n_files / batches), batch_bytes // max_file_bytes), 1
    )
    # Recursive file lookup disables partition discovery, so partition column values would not be read.
    partition_prefixes = tuple(f"{column}=" for column in schema.names)
    is_partitioned = any(
        name.startswith(partition_prefixes)
        for name in files.list_names(spark, folder.path_of(table))
    )
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=not is_partitioned
    )
    # The default maxFileAge would skip files more than a week older than the newest file seen.
    return (
        reader.option("maxFileAge", "36500d")
        .schema(schema)
        .parquet(folder.path_of(table))
        .select(schema.names)
    )
