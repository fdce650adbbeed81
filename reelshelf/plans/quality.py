"""Jobs that score data quality before and after cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelshelf.operators import cleaning, quality
from reelshelf.operators.combine import union_with_label
from reelshelf.operators.quality import Measures
from reelshelf.session import run_concurrently
from reelshelf.sources.tables import TableFolder, read_delivery, read_raw_catalog
from reelshelf.sources.versions import resolve_output
from reelshelf.sources.workspace import temporary_tables


def _measure_raw_and_clean(
    spark: SparkSession, data_dir: str, count_repeats: bool
) -> tuple[Measures, Measures]:
    """Return quality measures for the raw and clean catalogs. The clean catalog has no duplicate rows to count."""
    clean_df = cleaning.accepted(cleaning.clean_rows(read_delivery(spark, data_dir)))
    return Measures.of(read_raw_catalog(spark, data_dir), count_repeats), Measures.of(
        clean_df, count_repeats=False
    )


def _union_scores(raw: Measures, clean: Measures) -> DataFrame:
    return union_with_label(
        "dataset", {"raw": raw.scores(), "clean": clean.scores()}
    ).drop("duplicate_rows")


def quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score and grade the raw and clean catalogs, and publish how much cleaning improves each metric."""
    with resolve_output(spark, out_dir, "quality").new() as version, temporary_tables(
        spark
    ):
        raw, clean = run_concurrently(
            spark,
            *(
                measures.stored
                for measures in _measure_raw_and_clean(
                    spark, data_dir, count_repeats=True
                )
            )
        )
        scores_df = _union_scores(raw, clean)
        tables = {
            "scores": scores_df,
            "comparison": quality.compare_scores(scores_df),
            "completeness": quality.compare_completeness(raw, clean),
        }
        return version.write_all(tables)["scores"]


def quality_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each quality metric between the raw and clean catalogs, and report the improvement."""
    return quality.compare_scores(
        _union_scores(*_measure_raw_and_clean(spark, data_dir, count_repeats=True))
    )


def validity_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pass rate of each domain rule before and after cleaning."""
    raw, clean = _measure_raw_and_clean(spark, data_dir, count_repeats=False)
    return union_with_label(
        "dataset", {"raw": raw.pass_rates(), "clean": clean.pass_rates()}
    )


def completeness_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each column's completeness before and after cleaning."""
    return quality.compare_completeness(
        *_measure_raw_and_clean(spark, data_dir, count_repeats=False)
    )


def score_any_table(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = ("orders", "lineitem", "events"),
) -> DataFrame:
    """Score non-catalog tables on the quality dimensions that apply to them."""
    folder = TableFolder(spark, data_dir)
    scores_df = union_with_label(
        "table_name",
        {table: quality.assess_quality(folder.read(table)) for table in tables},
    )
    return scores_df.drop(
        "missing_cells_pct", "duplicate_pct", "validity", "consistency"
    )
