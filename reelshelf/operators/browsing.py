"""A persisted browse table and bitmap index for evaluating filter requests without querying the store.

Titles are numbered in display order. For each chunk of 32,768 title numbers, the index holds one bitmap per
filter value. Filtering takes a few bitwise ORs and ANDs per chunk and counting is a popcount, so
(request, title) rows are only generated when the matching titles need to be listed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from reelshelf.functions.formulas import (
    literal,
    aliased_columns,
    inline_rows_expr,
    total,
)
from reelshelf.operators import bitmaps
from reelshelf.operators.bitmaps import ALL_TITLES_FACET
from reelshelf.operators.combine import union_by_name
from reelshelf.operators.corpus import join_array_columns, with_names
from reelshelf.operators.ranking import add_row_numbers
from reelshelf.sources.store import Store
from reelshelf.sources.tables import TableFolder
from reelshelf.sources.workspace import materialize

# Approximate size in bytes of each broadcast block of requests.
BLOCK_BYTES = 4 << 20

FILTERS = ("type", "release_year", "rating", "genre", "country")

# SQL expression for a title's array of values, by facet.
_FACET_VALUE_EXPRS = {
    "type": "array(type)",
    "release_year": "array(string(release_year))",
    "rating": "array(rating)",
    "genre": "genres",
    "country": "countries",
    "year_type": "array(year_added || ' ' || type)",
    ALL_TITLES_FACET: "array('')",
}
_SELECTED_FACETS_EXPR = """struct(
    if(type_filter != 'All', array(type_filter), NULL) AS type,
    ratings AS rating, genre_names AS genre, country_names AS country)"""


def _build_filter_index(numbered_df: DataFrame) -> DataFrame:
    """Return one row per chunk, with its ``first_no`` and an ``entries`` array of ``facet, facet_value, bitmap``."""
    position_cols = aliased_columns(
        bit="bitmap_bit_position(browse_no)",
        first_no="browse_no - bitmap_bit_position(browse_no)",
    )
    facets_expr = inline_rows_expr(
        {"facet": literal(facet), "owned": values_expr}
        for facet, values_expr in _FACET_VALUE_EXPRS.items()
    )
    return (
        numbered_df.select(*position_cols, expr(facets_expr))
        .selectExpr(
            "first_no", "bit", "facet", "explode(array_compact(owned)) AS facet_value"
        )
        .groupBy("first_no", "facet", "facet_value")
        .agg(*aliased_columns(bitmap="bitmap_construct_agg(bit)"))
        .groupBy("first_no")
        .agg(
            *aliased_columns(
                entries="sort_array(collect_list(struct(facet, facet_value, bitmap)))"
            )
        )
    )


@dataclass(frozen=True)
class BrowseIndex:
    """The browse ``table`` (titles with a ``browse_no`` and arrays joined into strings) and its bitmap index ``chunks``."""

    table: DataFrame
    chunks: DataFrame

    @classmethod
    def build(cls, store: Store, folder: TableFolder) -> "BrowseIndex":
        """Write the table and index, numbering titles from 1 by title and then id. Links are deduplicated."""
        corpus_df = materialize(with_names(store.titles, store.with_distinct_links()))
        numbered_df = add_row_numbers(corpus_df, ["title", "show_id"], "browse_no")
        tables = {
            "browse_table": join_array_columns(numbered_df),
            "filter_index": _build_filter_index(numbered_df),
        }
        return cls(*folder.write_all(tables).values())

    @classmethod
    def load(cls, folder: TableFolder) -> "BrowseIndex":
        return cls(folder.read("browse_table"), folder.read("filter_index"))

    def _evaluate(
        self, requests: DataFrame, kernel: Callable, output_schema: str
    ) -> DataFrame:
        """Broadcast the requests in blocks and apply ``kernel`` to every index chunk, without shuffling the index."""
        filters_df = requests.select(
            "request_id",
            "year_from",
            "year_to",
            *aliased_columns(chosen=_SELECTED_FACETS_EXPR),
        )
        n_bytes = filters_df.agg(
            expr(total("64 + octet_length(to_json(chosen))"))
        ).first()[0]
        n_blocks = max(ceil(n_bytes / BLOCK_BYTES), 1)

        def evaluate_block(block_no: int) -> DataFrame:
            block = filters_df.filter(
                f"pmod(xxhash64(request_id), {n_blocks}) = {block_no}"
            ).collect()
            broadcast_requests = requests.sparkSession.sparkContext.broadcast(
                [request.asDict(recursive=True) for request in block]
            )
            return self.chunks.mapInArrow(
                partial(kernel, broadcast_requests), output_schema
            )

        return (
            evaluate_block(0)
            if n_blocks == 1
            else union_by_name(
                materialize(evaluate_block(block_no)) for block_no in range(n_blocks)
            )
        )

    def value_counts(
        self, requests: DataFrame, facets: Sequence[str], own_filter: bool = True
    ) -> DataFrame:
        """Count each request's matches by facet value, as ``request_id, facet, facet_value, n_titles, first_no``.

        If ``own_filter`` is false, each facet is counted with the request's filter on that facet ignored.
        """
        output_schema = "request_id long, facet string, facet_value string, n_titles long, first_no long"
        chunk_counts_df = self._evaluate(
            requests,
            partial(bitmaps.count_values, list(facets), own_filter),
            output_schema,
        )
        aggregations = aliased_columns(
            n_titles="sum(n_titles)", first_no="min(first_no)"
        )
        return chunk_counts_df.groupBy("request_id", "facet", "facet_value").agg(
            *aggregations
        )

    def further_choices(self, requests: DataFrame) -> DataFrame:
        """Return each request's match count and first title if each facet value replaced its selection for that facet."""
        counts_df = materialize(self.value_counts(requests, FILTERS, own_filter=False))
        show_id_lookup_df = self.table.selectExpr(
            "browse_no AS first_no", "show_id AS first_show_id"
        )
        return counts_df.join(show_id_lookup_df, "first_no").select(
            *counts_df.columns, "first_show_id"
        )

    def match_counts(self, requests: DataFrame) -> DataFrame:
        """Return the matching and total title counts for every request."""
        counts_df = union_by_name(
            [
                self.value_counts(requests, [ALL_TITLES_FACET]),
                requests.select("request_id"),
            ]
        )
        match_counts_df = counts_df.groupBy("request_id").agg(
            *aliased_columns(n_matching=total("n_titles"))
        )
        return match_counts_df.withColumn(
            "n_total", self.table.agg(count("*")).scalar()
        )

    def matches(self, requests: DataFrame) -> DataFrame:
        """Return one row per request and matching title, with ``request_id`` and the browse table columns."""
        match_keys_df = self._evaluate(
            requests, bitmaps.list_titles, "request_id long, browse_no long"
        )
        return match_keys_df.join(self.table, "browse_no")
