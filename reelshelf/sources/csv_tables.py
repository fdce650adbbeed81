"""Read and write tables as UTF-8 CSV with a header, with lossless round trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Escape quotes by doubling, treat backslashes as literals and preserve whitespace. Spark's defaults differ in all three.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Null is written as an empty field and an empty string as "". The reader only distinguishes them if its
# nullValue differs from both, so it is set to Unicode noncharacters.
_UNUSED_SENTINEL = "\U0010fffe\U0010ffff"

# Multiline CSV files are not splittable, so keep them small enough for a single task.
RECORDS_PER_FILE = 250_000


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV files to a new directory, optionally partitioned by ``partition_by``."""
    writer = df.write.options(**CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE)
    writer.save(path, format="csv", partitionBy=list(partition_by) or None)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_csv``, failing on any record that does not match the schema."""
    return (
        spark.read.schema(schema)
        .options(
            **CSV_OPTIONS, multiLine=True, nullValue=_UNUSED_SENTINEL, mode="FAILFAST"
        )
        .csv(path)
    )
