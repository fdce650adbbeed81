"""Parquet tables bucketed by a hash of a key, so that joins on that key avoid a shuffle.

Spark only gets bucketing metadata from its catalog. The first session to read a bucketed table therefore registers
it as an external table, under a name derived from its path.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelshelf.functions.formulas import identifier, literal
from reelshelf.sources import files

# Readers skip row groups and pages using min/max statistics, so both are smaller than the defaults.
ROW_GROUP_BYTES, PAGE_ROWS = 16 << 20, 2_000

_CATALOG_LOCK = Lock()


def _catalog_table_name(location: str) -> str:
    return f"reelshelf_{hashlib.sha256(location.encode()).hexdigest()[:32]}"


def _format_column_list(columns: Sequence[str]) -> str:
    return f"({', '.join(map(identifier, columns))})"


@dataclass(frozen=True)
class BucketSpec:
    """A table layout with one file per ``key`` bucket and ``partition_by`` value, each sorted by ``sort_by``."""

    key: str
    n_buckets: int
    sort_by: Sequence[str]
    partition_by: Sequence[str] = ()

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition the rows into one partition per bucket."""
        return rows.repartition(self.n_buckets, self.key)

    def write(self, rows: DataFrame, path: str) -> None:
        """Write a new bucketed table. Unless partitioned as by ``deal``, every task writes a file for every bucket."""
        location = files.get_qualified_path(rows.sparkSession, path)
        writer = (
            rows.write.partitionBy(*self.partition_by)
            .bucketBy(self.n_buckets, self.key)
            .sortBy(*self.sort_by)
        )
        parquet_options = {
            "parquet.block.size": ROW_GROUP_BYTES,
            "parquet.page.row.count.limit": PAGE_ROWS,
        }
        writer.saveAsTable(
            _catalog_table_name(location), "parquet", path=location, **parquet_options
        )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read the bucketed table at ``path``, registering it in the catalog if needed."""
        location = files.get_qualified_path(spark, path)
        table_name = _catalog_table_name(location)
        partition_clause = f"PARTITIONED BY {_format_column_list(self.partition_by)}"
        with _CATALOG_LOCK:
            spark.sql(f"""
                CREATE TABLE IF NOT EXISTS {table_name} ({schema.toDDL()}) USING parquet
                {partition_clause if self.partition_by else ""}
                CLUSTERED BY {_format_column_list([self.key])} SORTED BY {_format_column_list(self.sort_by)} INTO {self.n_buckets} BUCKETS
                LOCATION {literal(location)}""")
            # Another session may have registered the table but not yet its partitions.
            if (
                self.partition_by
                and not spark.sql(f"SHOW PARTITIONS {table_name}").collect()
            ):
                spark.catalog.recoverPartitions(table_name)
        return spark.table(table_name)
