"""Incremental maintenance of the standard reports from additive count aggregates.

No report needs title-level rows. Shares, means and exact medians are derived from title counts per combination
of dimensions, and rankings from link counts per name, which are stored for all names rather than only the top N.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from reelshelf.catalog import (
    ACTOR,
    ATTRIBUTES,
    COUNTRY,
    DIRECTOR,
    GENRE,
    UNKNOWN,
    MultiValuedAttribute,
)
from reelshelf.functions.formulas import literal, aliased_columns
from reelshelf.operators import analytics, kpis
from reelshelf.operators.analytics import TOP_N, TITLE_DIMENSIONS
from reelshelf.operators.changes import StoreChange
from reelshelf.operators.combine import union_with_label, join_summaries, union_by_name
from reelshelf.operators.corpus import (
    CORPUS_ATTRIBUTES,
    build_delivery_corpus,
    with_names,
)
from reelshelf.operators.ledger import Ledger
from reelshelf.operators.ranking import top
from reelshelf.sources.layout import count_buckets
from reelshelf.sources.store import Store
from reelshelf.sources.tables import TableFolder
from reelshelf.sources.versions import Version, Versions
from reelshelf.sources.workspace import scratch

# Maps each report to its row key expression and its main metric column.
REPORT_COLUMNS = {
    "kpi_scorecard": ("kpi_key", "kpi_value"),
    "content_type_split": ("type", "n_titles"),
    "rating_distribution": ("rating", "n_titles"),
    "content_by_decade": ("decade", "total"),
    "catalog_growth_by_year": ("year_added", "cumulative_titles"),
    "content_freshness": ("freshness_bucket", "n_titles"),
    "top_countries": ("country_name", "n_titles"),
    "top_genres": ("genre_name", "n_titles"),
    "top_directors": ("director_name", "n_titles"),
    "top_actors": ("actor_name", "n_titles"),
    "avg_movie_runtime_by_decade": ("decade", "avg_runtime_min"),
    "genre_leaders_by_country": ("country_name || '|' || top_genre", "n_titles"),
}

_FACT_COLUMNS = (
    "show_id",
    "is_title",
    *TITLE_DIMENSIONS,
    *(attribute.corpus_column for attribute in CORPUS_ATTRIBUTES),
)


def _build_store_facts(store: Store) -> DataFrame:
    """Build a fact row per ``show_id``, including ids with links but no title, since rankings count orphaned links."""
    titles = store.titles.selectExpr("show_id", "true AS is_title", *TITLE_DIMENSIONS)
    linked_ids = union_by_name(
        store.links(attribute).select("show_id") for attribute in ATTRIBUTES
    ).distinct()
    orphan_ids = linked_ids.join(titles, "show_id", "left_anti").withColumn(
        "is_title", lit(False)
    )
    return with_names(union_by_name([titles, orphan_ids]), store.with_distinct_links())


def _count(facts: DataFrame) -> dict[str, DataFrame]:
    """Return the deltas for each aggregate table: its grouping keys and a count ``n`` taken from the fact's ``sign``."""
    weighted_facts = facts.select(
        "*",
        *aliased_columns(
            n="sign",
            known=f"array_remove(array_distinct(countries), {literal(UNKNOWN)})",
        ),
    )
    per_country = weighted_facts.selectExpr(
        "explode(known) AS country_name", "genres", "n"
    )
    is_domestic_expr = f"array_contains(known, {literal(kpis.HOME_COUNTRY)}) AS at_home"
    return {
        "trait_counts": weighted_facts.filter("is_title").select(
            *TITLE_DIMENSIONS, "n"
        ),
        "origin_counts": weighted_facts.filter("size(known) > 0").selectExpr(
            is_domestic_expr, "n"
        ),
        "pair_counts": per_country.selectExpr(
            "country_name", "explode(array_distinct(genres)) AS genre_name", "n"
        ),
        **{
            f"{attr.link_table}_counts": weighted_facts.selectExpr(
                f"explode({attr.corpus_column}) AS {attr.name_column}", "n"
            )
            for attr in ATTRIBUTES
        },
    }


def _add_up(*counts: DataFrame) -> DataFrame:
    return (
        union_by_name(counts)
        .groupBy(counts[0].drop("n").columns)
        .agg(*aliased_columns(n="sum(n)"))
        .filter("n > 0")
    )


def _have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    return left.exceptAll(right).union(right.exceptAll(left)).isEmpty()


@dataclass(frozen=True)
class _AggregateTables:
    """The stored aggregates of ``_count``, plus ``country_names``, since unlinked countries are counted too."""

    tables: Mapping[str, DataFrame]

    def _link_counts(self, attribute: MultiValuedAttribute) -> DataFrame:
        return self.tables[f"{attribute.link_table}_counts"].withColumnRenamed(
            "n", "n_titles"
        )

    def _ranking(
        self, attribute: MultiValuedAttribute, known_only: bool = True
    ) -> DataFrame:
        counts = self._link_counts(attribute)
        name_column = attribute.name_column
        candidates = (
            counts.filter(f"{name_column} != {literal(UNKNOWN)}")
            if known_only
            else counts
        )
        return top(candidates, [desc("n_titles"), name_column], TOP_N)

    def reports(self) -> dict[str, DataFrame]:
        dimension_counts, origin_counts, pair_counts = (
            self.tables[f"{kind}_counts"] for kind in ("trait", "origin", "pair")
        )
        diversity = kpis.compute_diversity_from_counts(
            self._link_counts(GENRE), self.tables["country_names"], origin_counts
        )
        return {
            "kpi_scorecard": kpis.scorecard(
                kpis.compute_kpis_from_counts(dimension_counts, diversity)
            ),
            "content_type_split": analytics.compute_category_shares(
                dimension_counts, "type", n="n"
            ),
            "rating_distribution": analytics.compute_category_shares(
                dimension_counts, "rating", n="n"
            ),
            "content_by_decade": analytics.content_by_decade(dimension_counts, n="n"),
            "catalog_growth_by_year": analytics.catalog_growth(dimension_counts, n="n"),
            "content_freshness": analytics.content_freshness(dimension_counts, n="n"),
            "top_countries": self._ranking(COUNTRY),
            "top_genres": self._ranking(GENRE, known_only=False),
            "top_directors": self._ranking(DIRECTOR),
            "top_actors": self._ranking(ACTOR),
            "avg_movie_runtime_by_decade": analytics.movie_runtime_by_decade(
                dimension_counts, n="n"
            ),
            "genre_leaders_by_country": analytics.rank_genres_by_country(
                pair_counts.withColumnRenamed("n", "n_titles")
            ),
        }


def _publish_aggregates(aggregates: Mapping[str, DataFrame], version: Version) -> None:
    version.write_all(_AggregateTables(version.write_all(aggregates)).reports())


def start(store: Store, target: Versions) -> Version:
    """Publish one table per report, plus the state that ``refresh_reports`` needs, in a single commit."""
    with target.new() as version:
        facts = Ledger.start(
            _build_store_facts(store), version, count_buckets(store.titles)
        ).withColumn("sign", lit(1))
        aggregates = {name: _add_up(counts) for name, counts in _count(facts).items()}
        _publish_aggregates(
            {
                **aggregates,
                "country_names": store.names(COUNTRY).select("country_name"),
            },
            version,
        )
    return version


def _upsert_facts(
    facts: DataFrame,
    target: Versions,
    retracted_titles: DataFrame | None = None,
    countries: DataFrame | None = None,
) -> Version:
    """Upsert facts and update the aggregates. Countries are only removed if the full ``countries`` list is given."""
    current_version = target.current()
    ledger = Ledger.open(current_version)
    saved_countries = current_version.read("country_names")
    with scratch(target.spark) as persist:
        revision = ledger.compare(
            facts.select(*_FACT_COLUMNS), persist, retracted_titles
        )
        if not revision and (
            countries is None or _have_same_rows(saved_countries, countries)
        ):
            return current_version
        aggregates = {
            name: _add_up(current_version.read(name), deltas)
            for name, deltas in _count(revision.differences).items()
        }
        if countries is None:
            countries = saved_countries.union(
                aggregates[f"{COUNTRY.link_table}_counts"]
                .drop("n")
                .subtract(saved_countries)
            )
        with target.new() as version:
            ledger.apply(revision, version)
            _publish_aggregates({**aggregates, "country_names": countries}, version)
    return version


def refresh_reports(incoming: DataFrame, target: Versions) -> Version:
    """Update the reports to reflect merging the cleaned ``incoming`` rows into the store, without reading the store.

    Only the facts of changed titles are aggregated. If nothing changed, nothing is published. Returns the
    version that is now current.
    """
    return _upsert_facts(
        build_delivery_corpus(incoming).withColumn("is_title", lit(True)), target
    )


def reconcile_reports(change: StoreChange, target: Versions) -> Version:
    """Like ``refresh_reports``, but for any store ``change``, including deleted titles or names and reassigned links."""
    countries = change.store.names(COUNTRY).select("country_name")
    return _upsert_facts(
        _build_store_facts(change.store), target, change.titles, countries
    )


def diff_reports(before: TableFolder, after: TableFolder) -> DataFrame:
    """Return ``report, item, value_before, value_after`` for each report row in either version."""

    def read_metrics(folder: TableFolder, value_column: str) -> DataFrame:
        metrics_by_report = {
            report: folder.read(report).selectExpr(
                f"string({key_expr}) AS item", f"double({metric}) AS {value_column}"
            )
            for report, (key_expr, metric) in REPORT_COLUMNS.items()
        }
        return union_with_label("report", metrics_by_report)

    return join_summaries(
        read_metrics(before, "value_before"),
        read_metrics(after, "value_after"),
        by=["report", "item"],
    )
