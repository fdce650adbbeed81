"""Jobs that profile a raw delivery before it is cleaned."""

from pyspark.sql import DataFrame, SparkSession

from reelshelf.catalog import COUNTRY, GENRE, LIST_COLUMNS
from reelshelf.functions.formulas import isin_expr
from reelshelf.operators import profiling, sketches
from reelshelf.session import run_concurrently
from reelshelf.sources.tables import read_delivery, read_raw_catalog
from reelshelf.sources.versions import Versions, resolve_output
from reelshelf.sources.workspace import scratch


def publish_profile(
    df: DataFrame, target: Versions, order_col: str = "row_no"
) -> DataFrame:
    """Publish the full profile of any table, and return the per-column profile."""
    spark = df.sparkSession
    data_df = df.drop(order_col)
    list_cols = [column for column in LIST_COLUMNS if column in data_df.columns]
    with scratch(spark) as persist, target.new() as version:

        def write_column_profile() -> DataFrame:
            profile_df = version.write(
                "columns", profiling.profile_columns(df, order_col)
            )
            version.write("missing_values", profiling.missing_report(profile_df))
            return profile_df

        def write_list_column_profile() -> None:
            counts_df = persist(profiling.value_counts(data_df.select(*list_cols)))
            country_genre_df = counts_df.filter(
                isin_expr("column_name", (COUNTRY.source_column, GENRE.source_column))
            )
            version.write_all(
                {
                    "list_columns": profiling.multi_value_breakdown(
                        counts_df, list_cols
                    ),
                    "top_countries_and_genres": profiling.top_values(country_genre_df),
                }
            )

        def write_overview() -> None:
            version.write("overview", profiling.overview(data_df))

        return run_concurrently(
            spark, write_column_profile, write_list_column_profile, write_overview
        )[0]


def profile_raw_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile each column of the delivery: data type, nulls, distinct values and sample values."""
    return publish_profile(
        read_delivery(spark, data_dir).drop("sent_at"),
        resolve_output(spark, out_dir, "profile"),
    )


def profile_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delivery's size and its counts of duplicate rows and IDs."""
    return profiling.overview(read_raw_catalog(spark, data_dir))


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivery's columns that have nulls, most nulls first, without the cost of a full profile."""
    return profiling.missing_report(
        profiling.count_nulls(read_raw_catalog(spark, data_dir))
    )


def multi_value_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct names and total occurrences in each comma-separated column."""
    counts_df = profiling.value_counts(
        read_raw_catalog(spark, data_dir).select(*LIST_COLUMNS)
    )
    return profiling.multi_value_breakdown(counts_df, LIST_COLUMNS)


def top_values(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Find the most frequent values of each column, exploding list columns into their items."""
    return profiling.top_values(
        profiling.value_counts(read_raw_catalog(spark, data_dir)), n
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each column and of distinct names in each list column."""
    return sketches.estimate_column_cardinality(read_raw_catalog(spark, data_dir))


def approx_frequent_names(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the delivery's most frequent directors, actors, countries and genres, with a bounded count error."""
    return sketches.find_heavy_hitters(
        read_raw_catalog(spark, data_dir), share=min_share
    )
