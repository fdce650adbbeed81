"""Merge a cleaned delivery into an existing store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from reelshelf.catalog import ATTRIBUTES, TITLE_SCHEMA
from reelshelf.functions.formulas import literal, aliased_columns, inline_rows_expr
from reelshelf.functions.text import LIST_SEPARATOR
from reelshelf.operators.combine import union_with_label, union_by_name
from reelshelf.operators.corpus import (
    build_delivery_corpus,
    filter_store_links,
    with_names,
)
from reelshelf.operators.normalize import (
    extract_distinct_names,
    build_link_tables,
    name_table,
    assign_name_ids,
)
from reelshelf.operators.skew import ROWS_PER_PARTITION, compute_num_partitions
from reelshelf.sources.store import Store
from reelshelf.sources.workspace import materialize, scratch

_NON_KEY_COLUMNS = [column for column in TITLE_SCHEMA.names if column != "show_id"]


def _repartition_by_row_count(rows: DataFrame, n_rows: int, key: str) -> DataFrame:
    """Repartition by ``key``, using the approximate count ``n_rows`` to bound the number of rows per partition.

    Spark would size partitions by shuffle bytes, but such narrow rows take many times that in a sort or hash table.
    """
    return rows.repartition(
        compute_num_partitions(rows.sparkSession, n_rows, ROWS_PER_PARTITION), key
    )


def replace_titles(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert titles by ``show_id``: an incoming row fully replaces the matching stored row."""
    return stored.join(incoming, "show_id", "left_anti").union(
        incoming.selectExpr(*stored.columns)
    )


def upsert_titles(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert titles like ``replace_titles``, adding each row's merge ``outcome``."""
    struct_expr = f"struct({', '.join(_NON_KEY_COLUMNS)})"
    old = stored.selectExpr("show_id", f"{struct_expr} AS old")
    new = incoming.selectExpr("show_id", f"{struct_expr} AS new")
    outcome_expr = """
        CASE WHEN old IS NULL THEN 'inserted'
             WHEN new IS NULL THEN 'kept'
             WHEN old <=> new THEN 'unchanged'
             ELSE 'updated' END"""
    merged = old.join(new, "show_id", "full").select(
        "show_id", *aliased_columns(row="coalesce(new, old)", outcome=outcome_expr)
    )
    return merged.select("show_id", "row.*", "outcome")


def assign_ids(store: Store, incoming: DataFrame) -> DataFrame:
    """Return a delivery's ``extract_distinct_names``, each with its ``name_id`` and an ``is_new`` flag.

    New ids start after the highest id in use, including those of dangling links, which must not resolve to a new name.
    """
    stored_names = union_with_label(
        "dimension",
        {a.name_table: store.names(a).toDF("name_id", "name") for a in ATTRIBUTES},
    )
    stored_links = union_with_label(
        "dimension",
        {a.name_table: store.links(a).toDF("show_id", "name_id") for a in ATTRIBUTES},
    )
    with scratch(incoming.sparkSession) as persist:
        names = union_by_name([persist(extract_distinct_names(incoming)), stored_names])
        grouped = _repartition_by_row_count(names, names.count(), "name").groupBy(
            "dimension", "name"
        )
        matched = grouped.agg(
            *aliased_columns(n_titles="max(n_titles)", name_id="min(name_id)")
        )
        incoming_names = materialize(matched.filter("n_titles > 0"))
    max_ids = (
        union_by_name([stored_names, stored_links])
        .groupBy("dimension")
        .agg(*aliased_columns(last_id="max(name_id)"))
    )
    new_names = (
        assign_name_ids(incoming_names.filter("name_id IS NULL").drop("name_id"))
        .join(broadcast(max_ids), "dimension", "left")
        .selectExpr(
            "dimension",
            "name",
            "n_titles",
            "name_id + coalesce(last_id, 0) AS name_id",
            "true AS is_new",
        )
    )
    return materialize(
        union_by_name(
            [
                incoming_names.filter("name_id IS NOT NULL").selectExpr(
                    "*", "false AS is_new"
                ),
                new_names,
            ]
        )
    )


def merge_names_and_links(
    store: Store, incoming: DataFrame, ids: DataFrame
) -> dict[str, DataFrame]:
    """Merge the eight name and link tables: append new names from ``assign_ids`` and replace incoming titles' links."""
    tables = {}
    incoming_links = build_link_tables(incoming, ids)
    for attribute in ATTRIBUTES:
        links = store.links(attribute)
        links = (
            links
            if store.bucketed
            else _repartition_by_row_count(links, links.count(), "show_id")
        )
        retained_links = links.join(incoming, "show_id", "left_anti").distinct()
        tables[attribute.name_table] = store.names(attribute).union(
            name_table(ids.filter("is_new"), attribute)
        )
        tables[attribute.link_table] = retained_links.union(
            incoming_links[attribute.link_table]
        )
    return tables


def describe_links(merged_store: Store, ids: DataFrame) -> DataFrame:
    """Return all links of a merged store with their ``name`` and whether ``assign_ids`` newly assigned its id."""
    links_by_table = {}
    for attribute in ATTRIBUTES:
        first_new_id = (
            name_table(ids.filter("is_new"), attribute)
            .agg(F.min(attribute.id_column))
            .scalar()
        )
        named_links = merged_store.links_with_names(attribute, "left").toDF(
            "name_id", "show_id", "name"
        )
        is_new = (col("name_id") >= first_new_id).eqNullSafe(True).alias("is_new_name")
        links_by_table[attribute.link_table] = named_links.select(
            "show_id", "name_id", "name", is_new
        )
    return union_with_label("bridge", links_by_table)


def diff_delivery(store: Store, incoming: DataFrame) -> DataFrame:
    """Return ``show_id, field_name, old_value, new_value`` for each field of a stored title that would change."""
    text_exprs = {
        field: f"string({field})"
        for field in _NON_KEY_COLUMNS
        if field not in ("year_added", "month_added")
    }
    for attribute in ATTRIBUTES:
        list_expr = f"array_join({attribute.corpus_column}, {literal(LIST_SEPARATOR)})"
        text_exprs[attribute.source_column] = f"nullif({list_expr}, '')"

    def select_prefixed(corpus: DataFrame, prefix: str) -> DataFrame:
        return corpus.selectExpr(
            "show_id",
            *(f"{expr} AS {prefix}_{field}" for field, expr in text_exprs.items()),
        )

    stored = with_names(
        store.titles.join(incoming, "show_id", "left_semi"),
        filter_store_links(store, incoming),
    )
    joined = select_prefixed(stored, "old").join(
        select_prefixed(build_delivery_corpus(incoming), "new"), "show_id"
    )
    unpivot_expr = inline_rows_expr(
        {"field_name": literal(f), "old_value": f"old_{f}", "new_value": f"new_{f}"}
        for f in text_exprs
    )
    return joined.selectExpr("show_id", unpivot_expr).filter(
        "NOT old_value <=> new_value"
    )
