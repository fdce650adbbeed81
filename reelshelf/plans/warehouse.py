"""Jobs that build, validate and update the nine-table store. No job modifies its input.

An ``indexed`` store, such as one written by ``index_store``, keeps its layout across merges, deletes and consolidation.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from reelshelf.catalog import (
    ACTOR,
    ATTRIBUTES,
    COUNTRY,
    DIRECTOR,
    GENRE,
    LIST_COLUMNS,
    UNKNOWN,
)
from reelshelf.functions.formulas import literal, aliased_columns
from reelshelf.operators import (
    analytics,
    cleaning,
    corpus,
    integrity,
    lookalikes,
    merging,
    normalize,
    validation,
)
from reelshelf.operators.consolidation import Replacements
from reelshelf.plans import ingest
from reelshelf.session import run_concurrently
from reelshelf.sources.layout import write_indexed, write_store
from reelshelf.sources.store import Store
from reelshelf.sources.tables import TableFolder, read_delivery
from reelshelf.sources.versions import Versions, resolve_output
from reelshelf.sources.workspace import (
    PersistFn,
    leaves_only_its_result,
    materialize,
    new_folder_path,
    scratch,
    temporary_tables,
)

log = logging.getLogger(__name__)


def _read_loadable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_loadable(cleaning.clean_rows(read_delivery(spark, data_dir)))


def _quarantine_and_validate(
    cleaned_df: DataFrame, version: TableFolder, persist: PersistFn
) -> DataFrame:
    """Quarantine the cleaned rows that violate a store constraint, then validate and return the remaining rows."""
    cleaned_df = persist(cleaned_df)
    incoming_df = cleaning.filter_loadable(cleaned_df)
    run_concurrently(
        version.spark,
        lambda: version.write(
            "rejected", validation.get_invalid_rows(cleaned_df, validation.LOAD_RULES)
        ),
        lambda: validation.require_valid(incoming_df),
    )
    return incoming_df


def load_store(
    cleaned_df: DataFrame, target: Versions, indexed: bool = False
) -> TableFolder:
    """Build the nine tables from cleaned rows, committing them as the current store only if integrity checks pass."""
    spark = cleaned_df.sparkSession
    with scratch(spark) as persist, target.new() as version, temporary_tables(spark):
        write_store(
            normalize.normalize(_quarantine_and_validate(cleaned_df, version, persist)),
            version,
            indexed,
        )
        report_df = version.write(
            "verification", integrity.verify_integrity(Store.read(spark, version.path))
        )
        orphan_counts = {
            f"no_orphans_in_{row.table_name}": row.n_orphans
            for row in report_df.collect()
            if row.n_orphans
        }
        if orphan_counts:
            raise validation.InvalidCatalogError(orphan_counts)
    return version


def ensure_store(spark: SparkSession, source: str, work_dir: str) -> Store:
    """Return the store under ``work_dir``, building it from the CSV delivery at ``source`` if it has no titles.

    Does not check for staleness. A rerun after an interrupted build reuses the clean catalog if it was completed.
    """
    raw_versions, clean_versions, store_versions = (
        Versions(spark, f"{work_dir}/{stage}") for stage in ("raw", "clean", "store")
    )
    store_version = store_versions.current()
    if (
        store_version
        and store_version.has("titles")
        and not Store.read(spark, store_version.path).titles.isEmpty()
    ):
        log.info("The store at %s is ready", store_version.path)
        return Store.read(spark, store_version.path)
    clean_version = clean_versions.current()
    if clean_version is None:
        delivery_df = (
            ingest.import_csv(spark, source, raw_versions)
            .drop("file_name")
            .withColumnRenamed("record_no", "row_no")
        )
        clean_version = ingest.publish_clean(delivery_df, clean_versions)
    return Store.read(
        spark, load_store(ingest.read_clean_catalog(clean_version), store_versions).path
    )


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    indexed: bool = False,
) -> DataFrame:
    """Rebuild the store from the raw delivery, and return the row and orphan counts of each written table."""
    cleaned_df = cleaning.clean_rows(read_delivery(spark, data_dir))
    return load_store(
        cleaned_df, resolve_output(spark, out_dir, "store"), indexed
    ).read("verification")


def index_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Publish the store in a layout optimized for common filters and joins, and return statistics for each lookup."""
    with resolve_output(spark, out_dir, "store").new() as version:
        indexed_store = write_indexed(Store.read(spark, data_dir), version, n_buckets)
    return analytics.compute_lookup_statistics(indexed_store)


def bootstrap_from_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Build the store from raw CSV if it does not exist, and return its titles with their link counts."""
    source = source or TableFolder(spark, data_dir).path_of("csv_records")
    store = ensure_store(spark, source, out_dir or new_folder_path(spark, "bootstrap"))
    count_exprs = {
        f"n_{attr.name_table}": f"count_if(bridge = {literal(attr.link_table)})"
        for attr in ATTRIBUTES
    }
    link_counts_df = (
        normalize.union_link_tables(store.tables())
        .groupBy("show_id")
        .agg(*aliased_columns(**count_exprs))
    )
    title_cols = (
        "show_id",
        "type",
        "title",
        "date_added",
        "release_year",
        "description",
    )
    return (
        store.titles.select(*title_cols)
        .join(link_counts_df, "show_id", "left")
        .fillna(0, subset=list(count_exprs))
    )


def build_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dense surrogate keys, in name order, to the delivery's distinct genres, countries, directors and actors."""
    return normalize.assign_name_ids(
        normalize.extract_distinct_names(_read_loadable_rows(spark, data_dir)).drop(
            "n_titles"
        )
    )


@leaves_only_its_result
def build_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the delivery's four list columns into distinct bridge rows linking titles to name IDs."""
    list_columns_df = materialize(
        _read_loadable_rows(spark, data_dir).select("show_id", *LIST_COLUMNS)
    )
    name_ids_df = materialize(
        normalize.assign_name_ids(normalize.extract_distinct_names(list_columns_df))
    )
    return normalize.union_link_tables(
        normalize.build_link_tables(list_columns_df, name_ids_df)
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored links that reference a missing title or name."""
    return integrity.foreign_key_report(Store.read(spark, data_dir))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the nine stored tables."""
    return integrity.count_table_rows(Store.read(spark, data_dir))


def title_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the store into one row per title with its genres, directors, cast and countries."""
    store = Store.read(spark, data_dir)
    return corpus.join_array_columns(corpus.with_names(store.titles, store))


def cascade_delete(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    titles_where: str = "release_year < 2000",
    genres: Sequence[str] = ("Small-Studio Picks",),
    countries: Sequence[str] = (),
    directors: Sequence[str] = (),
    actors: Sequence[str] = (UNKNOWN,),
) -> DataFrame:
    """Publish the store without the selected titles, names and their links, and count the deleted rows.

    By default, deletes titles released before 2000, one discontinued genre and the placeholder actor.
    """
    store = Store.read(spark, data_dir)
    names_to_delete = {
        GENRE: genres,
        COUNTRY: countries,
        DIRECTOR: directors,
        ACTOR: actors,
    }
    with resolve_output(spark, out_dir, "store").new() as version, temporary_tables(
        spark
    ):
        updated_store = write_store(
            integrity.cascade_delete(store, expr(titles_where), names_to_delete),
            version,
            store.bucketed,
        )
    return integrity.build_deletion_report(store, updated_store)


def remove_orphans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the store without links that reference a missing title or name, and count the deleted rows."""
    store = Store.read(spark, data_dir)
    with resolve_output(spark, out_dir, "store").new() as version:
        updated_store = write_store(
            integrity.drop_orphan_links(store), version, store.bucketed
        )
    return integrity.build_deletion_report(store, updated_store)


@leaves_only_its_result
def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List likely duplicate titles stored under different IDs, which deduplication by ID cannot detect."""
    return lookalikes.duplicate_titles(Store.read(spark, data_dir).titles)


@leaves_only_its_result
def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored spelling variants of the same name, which split its count in the rankings."""
    return lookalikes.name_variants(Store.read(spark, data_dir))


def consolidate_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the store with duplicate titles and name variants merged into canonical rows, and return its titles.

    Also writes ``replaced_titles`` and ``replaced_names``, which map each removed ID to its canonical ID.
    """
    store = Store.read(spark, data_dir)
    with resolve_output(spark, out_dir, "store").new() as version, temporary_tables(
        spark
    ):
        replacements = Replacements.find(store, version)
        updated_store = write_store(replacements.apply(store), version, store.bucketed)
    titles_df = corpus.join_array_columns(
        corpus.with_names(updated_store.titles, updated_store)
    )
    return titles_df.join(replacements.n_copies(), "show_id", "left").fillna(
        {"n_copies": 1}
    )


@leaves_only_its_result
def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level changes that the delivery would make to existing titles."""
    store = Store.read(spark, data_dir)
    matched_df = materialize(
        _read_loadable_rows(spark, data_dir).join(store.titles, "show_id", "left_semi")
    )
    return merging.diff_delivery(store, matched_df)


def upsert_titles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the delivery into the stored titles, publish the result, and return each title with its outcome.

    The ``titles`` table has the store's schema, and ``outcomes`` covers only the delivered titles.
    """
    existing_df = Store.read(spark, data_dir).titles
    with scratch(spark) as persist, resolve_output(
        spark, out_dir, "titles"
    ).new() as version:
        incoming_df = _quarantine_and_validate(
            cleaning.clean_rows(read_delivery(spark, data_dir)), version, persist
        )
        merged_df = merging.upsert_titles(
            existing_df.join(incoming_df, "show_id", "left_semi"), incoming_df
        )
        tables = {
            "titles": merging.replace_titles(existing_df, incoming_df),
            "outcomes": merged_df.select("show_id", "outcome"),
        }
        titles_df, outcomes_df = version.write_all(tables).values()
    return titles_df.join(outcomes_df, "show_id", "left").fillna({"outcome": "kept"})


def merge_names_and_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the stored names and links merged with the delivery's, preserving existing IDs, and return the links."""
    store = Store.read(spark, data_dir)
    with scratch(spark) as persist:
        incoming_df = persist(
            _read_loadable_rows(spark, data_dir).select("show_id", *LIST_COLUMNS)
        )
        name_ids = merging.assign_ids(store, incoming_df)
        merged_tables = resolve_output(spark, out_dir, "links").publish(
            merging.merge_names_and_links(store, incoming_df, name_ids)
        )
    return merging.describe_links(store.replace(merged_tables), name_ids)


def merge_delivery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the whole store merged with the delivery in one commit, and return each table's row and orphan counts."""
    store = Store.read(spark, data_dir)
    with scratch(spark) as persist, resolve_output(
        spark, out_dir, "store"
    ).new() as version, temporary_tables(spark):
        incoming_df = _quarantine_and_validate(
            cleaning.clean_rows(read_delivery(spark, data_dir)), version, persist
        )
        titles_df = merging.replace_titles(store.titles, incoming_df)
        name_ids = merging.assign_ids(store, incoming_df)
        merged_store = Store.of(
            {
                "titles": titles_df,
                **merging.merge_names_and_links(store, incoming_df, name_ids),
            }
        )
        write_store(merged_store, version, store.bucketed)
    return integrity.verify_integrity(Store.read(spark, version.path))
