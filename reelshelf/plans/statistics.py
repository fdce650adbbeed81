"""Jobs that compute exploratory statistics for the stored catalog."""

from pyspark.sql import DataFrame, SparkSession

from reelshelf.catalog import COUNTRY, GENRE
from reelshelf.operators import analytics, sketches, statistics
from reelshelf.sources.store import Store
from reelshelf.sources.tables import read_titles
from reelshelf.sources.versions import resolve_output


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the numeric columns: count, mean, spread and exact quartiles."""
    return statistics.numeric_summary(read_titles(spark, data_dir))


def runtime_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the interquartile range (IQR) fences for runtime and count the outliers."""
    return statistics.runtime_outliers(read_titles(spark, data_dir))


def runtime_outliers_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the titles whose runtime is an outlier within any of their genres."""
    return statistics.find_runtime_outliers_by_genre(Store.read(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate release year, year added and runtime for titles whose duration is in minutes."""
    return statistics.compute_runtime_correlations(read_titles(spark, data_dir))


def release_year_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles per release year, including years with no titles."""
    return statistics.release_year_histogram(read_titles(spark, data_dir))


def runtime_histogram(spark: SparkSession, data_dir: str, bins: int = 40) -> DataFrame:
    """Compute a histogram of runtimes with equal-width bins."""
    return statistics.runtime_histogram(read_titles(spark, data_dir), bins)


def approx_runtime_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the runtime quartiles for each country and genre."""
    return sketches.estimate_runtime_quartiles(Store.read(spark, data_dir))


def eda_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the exploratory statistics and chart tables together, and return the headline metrics."""
    store = Store.read(spark, data_dir)
    titles_df = store.titles
    tables = {
        "headline": statistics.summarize_catalog(titles_df),
        "numeric_summary": statistics.numeric_summary(titles_df),
        "runtime_outliers": statistics.runtime_outliers(titles_df),
        "correlation_matrix": statistics.compute_runtime_correlations(titles_df),
        "release_year_histogram": statistics.release_year_histogram(titles_df),
        "runtime_histogram": statistics.runtime_histogram(titles_df),
        "content_type_split": analytics.compute_category_shares(titles_df, "type"),
        "rating_distribution": analytics.compute_category_shares(titles_df, "rating"),
        "added_by_year_type": analytics.added_by_year_type(titles_df),
        "top_genres": analytics.get_top_names(store, GENRE, known_only=False),
        "top_countries": analytics.get_top_names(store, COUNTRY),
    }
    return resolve_output(spark, out_dir, "statistics").publish(tables)["headline"]
