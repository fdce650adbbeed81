"""DataFrame helpers shared by the operators: computed columns, document keys and scalable joins."""

import uuid
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, broadcast, count, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelshelf.functions.formulas import aliased_columns, total
from reelshelf.llm.arrays import BLOCK_BYTES, Batches, split_batches
from reelshelf.llm.sieve import IdBloomFilter, fits_in_filter
from reelshelf.sources.workspace import PersistFn

# About 50 MB in total, assuming a few numeric columns per row.
MAX_BROADCAST_ROWS = 500_000

# IDs may be null or duplicated, so a document is keyed by its ID and a hash of its text. Identical rows are one
# document. A document with a null ID gets variant -1 and a surrogate ID of at least 2 ** 62, so it sorts last.
DOCUMENT_KEY_COLUMNS = ["doc_id", "variant"]
_DOCUMENT_KEY_EXPRS = {
    "doc_id": f"coalesce(bigint(doc_id), shiftrightunsigned(xxhash64(text), 2) | {1 << 62})",
    "variant": f"if(doc_id IS NULL, -1, hash(text) & {(1 << 31) - 1})",
}


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return each text with its document key, as ``doc_id, variant, text``."""
    return docs.select(*aliased_columns(**_DOCUMENT_KEY_EXPRS, text="string(text)"))


def original_id_expr(doc_id: str, variant: str) -> str:
    """Return a SQL expression that recovers the original ID from a document key."""
    return f"if({variant} < 0, NULL, {doc_id})"


def temp_column_name() -> str:
    """Generate a unique column name that does not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def compute_sum(rows: DataFrame, sql_expr: str) -> int:
    """Return the sum of ``sql_expr`` over all rows."""
    return int(rows.agg(expr(total(sql_expr))).first()[0])


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_computed_columns(
    rows: DataFrame,
    input_cols: Sequence[str],
    compute: Callable[..., Mapping],
    added: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in the DDL schema ``added`` by applying ``compute`` to the ``input_cols`` of each batch.

    Existing columns with the same names are replaced. All others pass through, regardless of their names.
    """
    added_schema = StructType.fromDDL(added)
    arrow_schema = to_arrow_schema(added_schema)
    names = [name.lower() for name in rows.columns]
    input_indices = [names.index(name) for name in input_cols]
    passthrough_indices = [
        i for i, name in enumerate(names) if name not in added_schema.names
    ]

    def process_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, block_bytes):
            computed = pa.RecordBatch.from_pydict(
                compute(*(batch[i] for i in input_indices)), arrow_schema
            )
            fields = [*batch.select(passthrough_indices).schema, *arrow_schema]
            yield pa.record_batch(
                [*(batch[i] for i in passthrough_indices), *computed.columns],
                pa.schema(fields),
            )

    renamed_df = rows.toDF(*(f"_{i}" for i in range(len(names))))
    schema = StructType(
        [*(renamed_df.schema[i] for i in passthrough_indices), *added_schema]
    )
    return renamed_df.mapInArrow(process_batches, schema).toDF(
        *(rows.columns[i] for i in passthrough_indices), *added_schema.names
    )


def apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator that uses ``doc_id`` and ``text``, and return only the original columns of ``docs``."""
    aliases = {
        name: name.lower() if name.lower() in ("doc_id", "text") else temp_column_name()
        for name in docs.columns
    }
    return (
        operator(docs.toDF(*aliases.values())).select(*aliases.values()).toDF(*aliases)
    )


def _broadcast_or_build_filter(
    lookup_df: DataFrame, id_column: str, weight: str
) -> tuple[DataFrame, IdBloomFilter | None]:
    """Mark ``lookup_df`` for broadcast if it is small; otherwise build a Bloom filter on its IDs, if they fit in one.

    ``weight`` is a SQL expression for how much each row counts towards ``MAX_BROADCAST_ROWS``.
    """
    if compute_sum(lookup_df, weight) <= MAX_BROADCAST_ROWS:
        return broadcast(lookup_df), None
    n_ids = lookup_df.agg(approx_count_distinct(id_column)).first()[0]
    return lookup_df, (
        IdBloomFilter(lookup_df, id_column, n_ids) if fits_in_filter(n_ids) else None
    )


def prefiltered_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str] = DOCUMENT_KEY_COLUMNS,
    how: str = "inner",
    weight: str = "1",
) -> DataFrame:
    """Inner or semi join ``rows`` with a persisted ``lookup_df``, shuffling few unmatched rows.

    The first join key in ``on`` must be an ID column.
    """
    lookup_df, bloom_filter = _broadcast_or_build_filter(lookup_df, on[0], weight)
    return (bloom_filter.passed(rows, on[0]) if bloom_filter else rows).join(
        lookup_df, list(on), how
    )


def join_documents(
    docs: DataFrame, lookup_df: DataFrame, how: str = "left", weight: str = "1"
) -> DataFrame:
    """Join ``docs`` with a persisted ``lookup_df`` on the document key.

    Non-key columns of ``lookup_df`` replace input columns of the same name. Rows that the Bloom filter rules out
    bypass the shuffle.
    """
    key_aliases = {name: temp_column_name() for name in DOCUMENT_KEY_COLUMNS}
    condition = " AND ".join(
        f"{_DOCUMENT_KEY_EXPRS[name]} = {alias}" for name, alias in key_aliases.items()
    )
    docs = docs.drop(*(name for name in lookup_df.columns if name not in key_aliases))
    lookup_df, bloom_filter = _broadcast_or_build_filter(lookup_df, "doc_id", weight)

    def join_on_key(rows: DataFrame, right_df: DataFrame) -> DataFrame:
        return rows.join(
            right_df.withColumnsRenamed(key_aliases), expr(condition), how
        ).drop(*key_aliases.values())

    if bloom_filter is None:
        return join_on_key(docs, lookup_df)
    id_expr = _DOCUMENT_KEY_EXPRS["doc_id"]
    # The optimiser rewrites a join with an empty relation as a projection.
    return join_on_key(bloom_filter.passed(docs, id_expr), lookup_df).union(
        join_on_key(bloom_filter.stopped(docs, id_expr), lookup_df.limit(0))
    )


def join_lookup_table(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join ``rows`` with a persisted ``lookup_df``, handling skewed keys.

    ``lookup_df`` holds a few numeric columns per ``key``, including the key's row count in ``size``. A small table
    is broadcast in full. For a large one, only the hot keys (over ``1 / MAX_BROADCAST_ROWS`` of the rows) are
    broadcast, which keeps the broadcast within the same limit and avoids shuffle skew. Null keys are not shuffled.
    """
    n_keys, n_rows = lookup_df.agg(count("*"), F.sum("size")).first()
    if n_keys <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup_df), key, "left")
    hot_keys_df = broadcast(lookup_df.where(f"size > {n_rows // MAX_BROADCAST_ROWS}"))
    hot_or_null_df = rows.join(hot_keys_df, key, "left").where(
        f"size IS NOT NULL OR {key} IS NULL"
    )
    return hot_or_null_df.unionByName(
        rows.where(f"{key} IS NOT NULL")
        .join(hot_keys_df, key, "left_anti")
        .join(lookup_df, key, "left")
    )


def with_leader_by_key(rows: DataFrame, key: str, keep: PersistFn) -> DataFrame:
    """Add a ``leader`` column to the persisted ``rows``, holding the minimum ``place`` for each ``key``."""
    leaders_df = keep(
        rows.groupBy(key).agg(*aliased_columns(leader="min(place)", size="count(*)"))
    )
    return join_lookup_table(rows, leaders_df, key).drop("size")
