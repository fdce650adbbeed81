"""Jobs that read, clean and validate a delivery."""

import logging

from pyspark.sql import DataFrame, SparkSession

from reelshelf.catalog import CLEAN_SCHEMA
from reelshelf.operators import cleaning, validation
from reelshelf.session import run_concurrently
from reelshelf.sources import csv_delivery
from reelshelf.sources.csv_tables import read_csv, write_csv
from reelshelf.sources.tables import TableFolder, read_delivery
from reelshelf.sources.versions import Versions, resolve_output
from reelshelf.sources.workspace import scratch, temporary_tables

log = logging.getLogger(__name__)


def import_csv(spark: SparkSession, source: str, target: Versions) -> DataFrame:
    """Parse a CSV delivery once into a table partitioned by outcome, and return the accepted rows.

    ``source`` is a CSV file, a directory of CSV files, or a ``.parquet`` table of records.
    """
    with temporary_tables(spark), target.new() as version:
        parsed_df = csv_delivery.parse_records(csv_delivery.read_records(spark, source))
        records_df = version.write("records", parsed_df, partition_by=["outcome"])
    return csv_delivery.get_accepted_rows(records_df)


def publish_clean(delivery_df: DataFrame, target: Versions) -> TableFolder:
    """Clean and validate a delivery, and publish it as CSV along with the quarantined rows and an audit summary."""
    spark = delivery_df.sparkSession
    with scratch(spark) as persist, target.new() as version:
        cleaned_df = persist(cleaning.clean_rows(delivery_df))
        catalog_df = cleaning.accepted(cleaned_df)
        validation.require_valid(catalog_df)
        *_, summary = run_concurrently(
            spark,
            lambda: write_csv(catalog_df, f"{version.path}/catalog.csv"),
            lambda: version.write("quarantine", cleaning.quarantined(cleaned_df)),
            lambda: version.write(
                "summary", cleaning.summarize_cleaning(delivery_df, cleaned_df)
            ).first(),
        )
    log.info("Cleaned the delivery: %s", summary.asDict())
    return version


def read_clean_catalog(version: TableFolder) -> DataFrame:
    """Read the catalog written by ``publish_clean``."""
    return read_csv(version.spark, f"{version.path}/catalog.csv", CLEAN_SCHEMA)


def read_catalog_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Read a CSV delivery into the typed raw catalog, quarantining malformed records with a reason.

    Reads the ``csv_records`` table unless ``source`` points to a directory of CSV files.
    """
    source = source or TableFolder(spark, data_dir).path_of("csv_records")
    return import_csv(spark, source, resolve_output(spark, out_dir, "raw"))


def clean_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the raw delivery into the validated 18-column catalog, and return the saved result."""
    return read_clean_catalog(
        publish_clean(
            read_delivery(spark, data_dir), resolve_output(spark, out_dir, "clean")
        )
    )


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what a cleaning run removes, repairs and fills."""
    delivery_df = read_delivery(spark, data_dir)
    return cleaning.summarize_cleaning(delivery_df, cleaning.clean_rows(delivery_df))


def validate_catalog(
    spark: SparkSession, data_dir: str, gate: bool = False
) -> DataFrame:
    """Count the cleaned rows that fail each critical and soft check, before any rows are quarantined.

    If ``gate`` is true, raise a single error listing all critical failures, and warn about soft failures.
    """
    checks_df = validation.run_checks(
        cleaning.clean_rows(read_delivery(spark, data_dir))
    )
    if gate:
        validation.enforce_checks(checks_df)
    return checks_df


def check_load_constraints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the delivered rows that the store would reject, with every constraint each row violates."""
    cleaned_df = cleaning.clean_rows(read_delivery(spark, data_dir), keep_repeats=True)
    with resolve_output(spark, out_dir, "violations").new() as version:
        violations_df = version.write(
            "violations", validation.find_load_violations(cleaned_df)
        )
        version.write(
            "violations_per_rule", validation.violations_per_rule(violations_df)
        )
    return violations_df
