"""Nightly job that builds all scheduled reports from one delivery and one store."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelshelf.functions.formulas import aliased_columns
from reelshelf.operators.combine import union_with_label
from reelshelf.plans import (
    analytics,
    profiling,
    quality,
    scorecard,
    search,
    similarity,
    statistics,
)
from reelshelf.session import run_concurrently
from reelshelf.sources.versions import resolve_output

REPORTS = (
    profiling.profile_raw_catalog,
    quality.quality_report,
    analytics.run_analytics_library,
    statistics.eda_report,
    analytics.overview_chart_data,
    scorecard.kpi_scorecard,
    scorecard.ranked_insights,
    similarity.recommend_titles,
    search.search_titles,
)


def publish_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each report to a subdirectory named after it, and return the row count of each report's main table."""
    root = resolve_output(spark, out_dir, "reports")
    jobs = {
        report.__name__: partial(
            report, spark, data_dir, root.child(report.__name__).path
        )
        for report in REPORTS
    }
    results = zip(jobs, run_concurrently(spark, *jobs.values()))
    return union_with_label(
        "report",
        {name: df.agg(*aliased_columns(n_rows="count(*)")) for name, df in results},
    )
