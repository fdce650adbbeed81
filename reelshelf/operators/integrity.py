"""Referential integrity for Parquet tables: foreign key checks and cascading deletes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from reelshelf.catalog import ATTRIBUTES, MultiValuedAttribute
from reelshelf.functions.formulas import aliased_columns, total
from reelshelf.operators.combine import union_with_label, join_summaries
from reelshelf.sources.store import Store
from reelshelf.sources.workspace import materialize


def count_table_rows(store: Store, count_column: str = "n_rows") -> DataFrame:
    """Return the row count of each of the nine tables."""
    aggregations = aliased_columns(**{count_column: "count(*)"})
    return union_with_label(
        "table_name",
        {table: df.agg(*aggregations) for table, df in store.tables().items()},
    )


def _count_orphans(links: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Count the links whose ``key`` is not in ``parent``. Links are pre-aggregated by key to avoid a skewed join."""
    key_counts = links.groupBy(key).agg(*aliased_columns(n="count(*)"))
    joined = key_counts.join(parent.selectExpr(key, "true AS found"), key, "left")
    is_missing = "found IS NULL"
    aggregations = aliased_columns(
        n_links=total("n"),
        n_orphans=total("n", where=is_missing),
        n_missing_keys=f"count_if({is_missing})",
    )
    return joined.agg(*aggregations)


def foreign_key_report(store: Store) -> DataFrame:
    """Report the orphan link counts of each link table against each of its two parent tables."""
    reports = {}
    for attribute in ATTRIBUTES:
        foreign_keys = {"titles": "show_id", attribute.name_table: attribute.id_column}
        checks = {
            parent: _count_orphans(store.links(attribute), store.table(parent), key)
            for parent, key in foreign_keys.items()
        }
        reports[attribute.link_table] = union_with_label("parent", checks)
    return union_with_label("bridge", reports)


def get_valid_links(store: Store, attribute: MultiValuedAttribute) -> DataFrame:
    """Return the links whose title and name both exist."""
    with_name = store.links_with_names(attribute, "left_semi")
    return with_name.join(store.titles, "show_id", "left_semi").select(
        "show_id", attribute.id_column
    )


def drop_orphan_links(store: Store) -> Store:
    """Return the store without links that reference a missing title or name."""
    return store.replace(
        {
            attribute.link_table: get_valid_links(store, attribute)
            for attribute in ATTRIBUTES
        }
    )


def verify_integrity(store: Store) -> DataFrame:
    """Return ``table_name, n_rows, n_orphans`` for each table. Orphans reference a missing title or name."""
    valid_counts = {
        a.link_table: get_valid_links(store, a).agg(
            *aliased_columns(n_sound="count(*)")
        )
        for a in ATTRIBUTES
    }
    counts = join_summaries(
        count_table_rows(store),
        union_with_label("table_name", valid_counts),
        by=["table_name"],
    )
    return counts.selectExpr(
        "table_name", "n_rows", "coalesce(n_rows - n_sound, 0) AS n_orphans"
    )


def cascade_delete(
    store: Store,
    title_condition: Column,
    names: Mapping[MultiValuedAttribute, Sequence[str]],
) -> Store:
    """Return the store without the matching titles, the given names, and all links that reference them.

    Pre-existing orphan links are outside the scope of the delete and are kept.
    """
    deleted_title_ids = store.titles.filter(title_condition).select("show_id")
    tables = {"titles": store.titles.filter(~title_condition.eqNullSafe(True))}
    for attribute in ATTRIBUTES:
        links = store.links(attribute)
        if names.get(attribute):
            name_condition = col(attribute.name_column).isin(*names[attribute])
            tables[attribute.name_table] = store.names(attribute).filter(
                ~name_condition
            )
            deleted_name_ids = materialize(
                store.names(attribute)
                .filter(name_condition)
                .select(attribute.id_column)
            )
            links = links.join(deleted_name_ids, attribute.id_column, "left_anti")
        remaining_links = links.join(deleted_title_ids, "show_id", "left_anti")
        tables[attribute.link_table] = remaining_links.select(
            "show_id", attribute.id_column
        )
    return store.replace(tables)


def build_deletion_report(before: Store, after: Store) -> DataFrame:
    """Report each table's row count before and after a delete, and the number of rows deleted."""
    counts = join_summaries(
        count_table_rows(before, "n_before"),
        count_table_rows(after, "n_after"),
        by=["table_name"],
    )
    return counts.selectExpr(
        "table_name", "n_before", "n_before - n_after AS n_deleted", "n_after"
    )
