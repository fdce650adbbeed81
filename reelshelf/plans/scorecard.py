"""Jobs that compute the catalog's KPIs and the insights derived from them."""

from pyspark.sql import DataFrame, SparkSession

from reelshelf.operators import insights, kpis
from reelshelf.operators.analytics import count_titles_by, count_yearly_additions
from reelshelf.sources.store import Store
from reelshelf.sources.tables import read_titles
from reelshelf.sources.versions import resolve_output
from reelshelf.sources.workspace import materialize, temporary_tables


def _load_store_and_counts(
    spark: SparkSession, data_dir: str
) -> tuple[Store, DataFrame]:
    store = Store.read(spark, data_dir)
    return store, materialize(count_titles_by(store.titles))


def kpi_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the titles added in the last full year, the year-over-year change and the compound growth rate."""
    return kpis.compute_growth(count_yearly_additions(read_titles(spark, data_dir)))


def kpi_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute freshness KPIs: the age of titles when added and the overall age of the catalog's content."""
    return kpis.freshness(
        count_titles_by(read_titles(spark, data_dir), ("year_added", "release_year"))
    )


def kpi_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the catalog's genre breadth, genre concentration and international reach."""
    return kpis.compute_diversity(Store.read(spark, data_dir))


def kpis_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the composition, freshness, diversity and format KPIs for each production country."""
    return kpis.compute_kpis_by_country(Store.read(spark, data_dir))


def kpi_scorecard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the 16 KPIs. The published table also includes each KPI's unit, context and description."""
    with resolve_output(spark, out_dir, "scorecard").new() as version, temporary_tables(
        spark
    ):
        scorecard_df = version.write(
            "scorecard",
            kpis.scorecard(kpis.compute_kpis(*_load_store_and_counts(spark, data_dir))),
        )
    return scorecard_df.drop("unit", "context", "description")


def kpi_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs for the overview tiles, each with its display text and a context note."""
    tiles_df = kpis.scorecard(
        kpis.compute_kpis(*_load_store_and_counts(spark, data_dir))
    ).filter("is_tile")
    return tiles_df.select(
        "kpi_no", "kpi_key", "label", "display_text", "context", "is_headline"
    )


def insight_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the metrics that insights need in addition to the KPIs: peaks, trends, top values and shares."""
    return insights.compute_insight_metrics(
        *_load_store_and_counts(spark, data_dir)
    ).select(
        "movie_share",
        "peak_year",
        "peak_added",
        "growth_trend",
        "top_three_countries",
        "top_three_share",
        "top_genre",
        "mature_share",
        "peak_decade",
        "runtime_trend",
        "one_season_share",
    )


def ranked_insights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Generate and rank catalog insights, and publish both the key insights and the full list by category."""
    with resolve_output(spark, out_dir, "insights").new() as version, temporary_tables(
        spark
    ):
        insights_df = insights.generate_insights(Store.read(spark, data_dir))
        ranked_df = version.write(
            "by_category", insights.group_insights_by_category(insights_df)
        )
        version.write("key_insights", insights.key_insights(ranked_df))
    return ranked_df.drop("category_no", "evidence")


def key_insights(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the top ``n`` insights formatted for display, each with its supporting evidence."""
    top_insights_df = insights.key_insights(
        insights.generate_insights(Store.read(spark, data_dir)), n
    )
    return top_insights_df.select(
        "rank", "insight_key", "category", "importance", "sentence", "evidence"
    )
