"""Normalize the clean catalog's comma-separated lists into name (dimension) and link (bridge) tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, explode

from reelshelf.catalog import ATTRIBUTES, TITLE_SCHEMA, MultiValuedAttribute
from reelshelf.functions.formulas import literal, aliased_columns
from reelshelf.functions.text import split_list_items
from reelshelf.operators.combine import union_with_label
from reelshelf.operators.ranking import add_row_numbers
from reelshelf.operators.skew import lookup_join
from reelshelf.session import run_concurrently
from reelshelf.sources.store import Store
from reelshelf.sources.workspace import materialize


def _explode_names(list_column: str) -> Column:
    return explode(array_distinct(split_list_items(list_column))).alias("name")


def extract_distinct_names(clean_df: DataFrame) -> DataFrame:
    """Return ``dimension, name, n_titles`` for the names of all four attributes, in a single pass."""
    stack_args = ", ".join(
        f"{literal(a.name_table)}, {a.source_column}" for a in ATTRIBUTES
    )
    unpivoted = clean_df.selectExpr(
        f"stack({len(ATTRIBUTES)}, {stack_args}) AS (dimension, names)"
    )
    exploded = unpivoted.select("dimension", _explode_names("names"))
    return exploded.groupBy("dimension", "name").agg(
        *aliased_columns(n_titles="count(*)")
    )


def assign_name_ids(names: DataFrame) -> DataFrame:
    """Add a sequential ``name_id``, starting from 1 in code point order within each dimension."""
    return add_row_numbers(names, ["name"], "name_id", within=["dimension"])


def _filter_by_attribute(
    name_ids: DataFrame, attribute: MultiValuedAttribute
) -> DataFrame:
    return name_ids.filter(f"dimension = {literal(attribute.name_table)}")


def name_table(name_ids: DataFrame, attribute: MultiValuedAttribute) -> DataFrame:
    """Select one attribute's ids and names, using the store's schema."""
    return (
        _filter_by_attribute(name_ids, attribute)
        .select("name_id", "name")
        .toDF(attribute.id_column, attribute.name_column)
    )


def build_link_tables(clean_df: DataFrame, name_ids: DataFrame) -> dict[str, DataFrame]:
    """Build one link per distinct item in each title's lists. The placeholder and common countries are hot keys."""

    def build_links(attribute: MultiValuedAttribute) -> DataFrame:
        mentions = clean_df.select("show_id", _explode_names(attribute.source_column))
        with_ids = lookup_join(
            mentions, _filter_by_attribute(name_ids, attribute), "name", size="n_titles"
        )
        return with_ids.selectExpr("show_id", f"name_id AS {attribute.id_column}")

    tables = run_concurrently(
        clean_df.sparkSession,
        *(partial(build_links, attribute) for attribute in ATTRIBUTES),
    )
    return {attribute.link_table: table for attribute, table in zip(ATTRIBUTES, tables)}


def normalize(clean_df: DataFrame) -> Store:
    """Build the nine store tables from a clean catalog. The input is read several times and should be materialized."""
    name_ids = materialize(assign_name_ids(extract_distinct_names(clean_df)))
    name_tables = {
        attribute.name_table: name_table(name_ids, attribute)
        for attribute in ATTRIBUTES
    }
    return Store.of(
        {
            "titles": clean_df.selectExpr(*TITLE_SCHEMA.names),
            **name_tables,
            **build_link_tables(clean_df, name_ids),
        }
    )


def union_link_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the four link tables into ``bridge, show_id, name_id``."""
    return union_with_label(
        "bridge",
        {
            a.link_table: tables[a.link_table].toDF("show_id", "name_id")
            for a in ATTRIBUTES
        },
    )
