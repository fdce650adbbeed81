"""Denormalize titles with arrays of their linked names, for browsing and indexing.

A title's lists came from a single source record, so they are known to fit in one row. Titles are
never collected per name, because those arrays would be unbounded.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, coalesce, sort_array

from reelshelf.catalog import (
    ACTOR,
    COUNTRY,
    DIRECTOR,
    GENRE,
    TITLE_SCHEMA,
    MultiValuedAttribute,
)
from reelshelf.functions.formulas import aliased_columns
from reelshelf.functions.text import join_items, split_list_items
from reelshelf.operators.combine import union_by_name
from reelshelf.operators.skew import compute_num_partitions
from reelshelf.sources.store import Store

CORPUS_ATTRIBUTES = (GENRE, DIRECTOR, ACTOR, COUNTRY)
TITLES_PER_PARTITION = 50_000


def with_names(
    titles: DataFrame,
    store: Store,
    attributes: Sequence[MultiValuedAttribute] = CORPUS_ATTRIBUTES,
    is_small_input: bool = False,
    n_titles: int | None = None,
) -> DataFrame:
    """Add a sorted array of linked names per attribute to any DataFrame with a ``show_id`` column.

    The links of all attributes share one shuffle, which the sort-merge join to the titles reuses. Set
    ``is_small_input``, e.g. for search results, to let Spark choose the join strategy. For a bucketed
    store, attributes are added one at a time instead, so low-cardinality ones need no shuffle.

    Links compress so well that a partition sized by shuffle bytes can be too large to sort in memory.
    Pass the store's ``n_titles`` to derive the partition count from the number of titles instead.
    """
    if store.bucketed and len(attributes) > 1:
        return reduce(
            lambda df, attribute: with_names(df, store, [attribute], is_small_input),
            attributes,
            titles,
        )
    links_df = union_by_name(
        store.named_links(attribute).selectExpr(
            "show_id", f"{i} AS kind", f"{attribute.name_column} AS name"
        )
        for i, attribute in enumerate(attributes)
    )
    columns = [attribute.corpus_column for attribute in attributes]
    aggregations = {
        column: f"sort_array(collect_list(if(kind = {i}, name, NULL)))"
        for i, column in enumerate(columns)
    }
    if n_titles is None or store.bucketed:
        links_df = store.by_title(links_df)
    else:
        links_df = links_df.repartition(
            compute_num_partitions(titles.sparkSession, n_titles, TITLES_PER_PARTITION),
            "show_id",
        )
    name_arrays_df = links_df.groupBy("show_id").agg(*aliased_columns(**aggregations))
    joined_df = titles.join(
        name_arrays_df if is_small_input else name_arrays_df.hint("merge"),
        "show_id",
        "left",
    )
    return joined_df.selectExpr(
        *titles.columns,
        *(f"coalesce({column}, array()) AS {column}" for column in columns),
    )


def filter_store_links(
    store: Store,
    titles: DataFrame,
    attributes: Sequence[MultiValuedAttribute] = CORPUS_ATTRIBUTES,
) -> Store:
    """Return the store with its links filtered to ``titles``, which reduces the shuffle for a small set of titles."""
    show_ids_df = titles.select("show_id")
    return store.replace(
        {
            a.link_table: store.links(a).join(show_ids_df, "show_id", "left_semi")
            for a in attributes
        }
    )


def build_delivery_corpus(clean_df: DataFrame) -> DataFrame:
    """Convert clean catalog rows to the format ``with_names`` would return after loading them into the store."""
    array_cols = (
        coalesce(
            sort_array(array_distinct(split_list_items(a.source_column))), array()
        ).alias(a.corpus_column)
        for a in CORPUS_ATTRIBUTES
    )
    return clean_df.select(*TITLE_SCHEMA.names, *array_cols)


def join_array_columns(df: DataFrame) -> DataFrame:
    """Convert every string array column to a comma-separated string. An empty array becomes ``''``."""
    return df.withColumns(
        {
            name: join_items(name)
            for name, dtype in df.dtypes
            if dtype == "array<string>"
        }
    )
