"""Read and write directories of Parquet tables, including the jobs' input tables."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from reelshelf.catalog import INGEST_SCHEMA, RAW_SCHEMA, REQUEST_SCHEMA, TITLE_SCHEMA
from reelshelf.functions.formulas import literal
from reelshelf.session import run_concurrently
from reelshelf.sources import files
from reelshelf.sources.buckets import BucketSpec

# Parquet options that enable delta encoding for large tables of terms and ids.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "6",
    "parquet.writer.version": "v2",
    "parquet.page.row.count.limit": "100000",
    "parquet.enable.dictionary#show_id": "false",
    "parquet.enable.dictionary#weight": "false",
}


@dataclass(frozen=True)
class TableFolder:
    """A directory that stores table ``x`` as the Parquet file or directory ``x.parquet``."""

    spark: SparkSession
    path: str

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def has(self, name: str) -> bool:
        return files.exists(self.spark, self.path_of(name))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table, preserving any bucketing. Passing a schema avoids a schema inference job."""
        if bucket_metadata := self.read_note(f"{name}.buckets"):
            stored_schema = StructType.fromJson(bucket_metadata.pop("schema"))
            return (
                BucketSpec(**bucket_metadata)
                .read(self.spark, self.path_of(name), stored_schema)
                .select((schema or stored_schema).names)
            )
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path_of(name))

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> DataFrame:
        """Write a new table with the given Parquet ``options`` and read it back from storage. Fails if it exists."""
        rows.write.options(**options).parquet(
            self.path_of(name), partitionBy=list(partition_by) or None
        )
        return self.spark.read.schema(rows.schema).parquet(self.path_of(name))

    def write_buckets(
        self, name: str, rows: DataFrame, bucket_spec: BucketSpec
    ) -> None:
        """Write a bucketed table and save its ``bucket_spec``, so that later sessions also read it as bucketed."""
        bucket_spec.write(rows, self.path_of(name))
        self.write_note(
            f"{name}.buckets",
            {**asdict(bucket_spec), "schema": rows.schema.toNullable().jsonValue()},
        )

    def write_all(
        self, tables: Mapping[str, DataFrame], **options: str
    ) -> dict[str, DataFrame]:
        """Write several tables concurrently."""
        write_actions = (
            partial(self.write, name, rows, **options) for name, rows in tables.items()
        )
        return dict(zip(tables, run_concurrently(self.spark, *write_actions)))

    def write_note(self, name: str, metadata: Any) -> None:
        """Write a small JSON metadata file alongside the tables."""
        files.create(
            self.spark, f"{self.path}/{name}.json", json.dumps(metadata).encode()
        )

    def read_note(self, name: str) -> Any:
        """Return the metadata saved by ``write_note``, or None if the file does not exist."""
        path = f"{self.path}/{name}.json"
        return (
            json.loads(files.read(self.spark, path))
            if files.exists(self.spark, path)
            else None
        )


def read_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw delivery: the twelve catalog columns plus ``row_no`` and ``sent_at``."""
    return TableFolder(spark, data_dir).read("raw_titles", INGEST_SCHEMA)


def read_raw_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the twelve catalog columns of the raw delivery."""
    return TableFolder(spark, data_dir).read("raw_titles", RAW_SCHEMA)


def read_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored titles table."""
    return TableFolder(spark, data_dir).read("titles", TITLE_SCHEMA)


def read_requests(spark: SparkSession, data_dir: str, page: str) -> DataFrame:
    """Read the saved requests for one page: ``recommend``, ``search`` or ``explore``."""
    return (
        TableFolder(spark, data_dir)
        .read("saved_requests", REQUEST_SCHEMA)
        .filter(f"page = {literal(page)}")
    )


def create_single_request(spark: SparkSession, **fields) -> DataFrame:
    """Create a one-row request DataFrame that can be processed like saved requests. Unspecified fields are null."""
    values = {"request_id": 1, **fields}
    return spark.range(1, numPartitions=1).select(
        *(
            lit(values.get(field.name)).cast(field.dataType).alias(field.name)
            for field in REQUEST_SCHEMA
        )
    )
