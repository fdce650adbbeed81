"""Build the SCD Type 2 history of each title: every version with its validity period.

A title's *states* are its stored row followed by its delivered rows. Each state that differs from the previous one
starts a new version, which takes one ordered pass per title. The states of hot keys are range-partitioned into
slices for separate tasks, and slice boundaries are reconciled using one summary row per slice.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import TimestampType

from reelshelf.catalog import LONG, TITLE_SCHEMA, schema
from reelshelf.functions.formulas import aliased_columns
from reelshelf.operators.cleaning import clean_rows
from reelshelf.operators.combine import union_by_name
from reelshelf.operators.ledger import Ledger
from reelshelf.operators.ranking import PARTITION_ID_EXPR, sort_rows
from reelshelf.operators.skew import HOT_KEY_THRESHOLD, find_hot_keys
from reelshelf.sources.versions import Version
from reelshelf.sources.workspace import materialize

STATE_SCHEMA = schema(TITLE_SCHEMA, source_row_no=LONG, sent_at=TimestampType())
# Nulls sort first: rows without a timestamp precede those with one, and a stored title precedes any delivered row.
STATE_ORDER = ("sent_at", "source_row_no")

_TRACKED_COLUMNS = TITLE_SCHEMA.names[1:]
_TRACKED_VALUES_EXPR = f"struct({', '.join(_TRACKED_COLUMNS)})"
_STATE_ORDER_EXPR = f"struct({', '.join(STATE_ORDER)})"
_SLICE_KEYS = ["show_id", "slice"]
_CROSS_SLICE_WINDOW = "OVER (PARTITION BY show_id ORDER BY slice)"


def titles_to_states(titles: DataFrame) -> DataFrame:
    """Convert stored titles to states with a null ``source_row_no`` and ``sent_at``."""
    return titles.selectExpr(
        *TITLE_SCHEMA.names,
        "bigint(NULL) AS source_row_no",
        "timestamp(NULL) AS sent_at",
    )


def delivery_to_states(delivery: DataFrame) -> DataFrame:
    """Convert every row of a raw delivery, batch or streaming, to a cleaned state without validating it."""
    return clean_rows(delivery, keep_repeats=True).selectExpr(
        *TITLE_SCHEMA.names, "row_no AS source_row_no", "sent_at"
    )


def _ordered_window(keys: list[str]) -> str:
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(STATE_ORDER)})"


def _detect_changes(
    states: DataFrame, keys: list[str], previous_values: str = "NULL"
) -> DataFrame:
    """Return the states that start a version. The first state per ``keys`` is compared with ``previous_values``."""
    is_changed = f"NOT {_TRACKED_VALUES_EXPR} <=> coalesce(lag({_TRACKED_VALUES_EXPR}) {_ordered_window(keys)}, {previous_values})"
    return (
        states.select("*", *aliased_columns(opens=is_changed))
        .filter("opens")
        .select(*STATE_SCHEMA.names, *keys[1:])
    )


def _build_versions(
    changes: DataFrame,
    keys: list[str],
    version_offset: str = "0",
    final_end: str = "NULL",
) -> DataFrame:
    """Number the ``changes`` after ``version_offset``. Each version ends at the next change, the last at ``final_end``."""
    row_number = f"bigint(row_number() {_ordered_window(keys)})"
    next_start = f"lead({_STATE_ORDER_EXPR}) {_ordered_window(keys)}"
    numbered = changes.select(
        "*",
        *aliased_columns(
            version_no=f"{version_offset} + {row_number}",
            end=f"coalesce({next_start}, {final_end})",
        ),
    )
    validity_columns = aliased_columns(
        valid_from="sent_at", valid_to="end.sent_at", is_current="end IS NULL"
    )
    return numbered.select(
        "show_id", "version_no", *_TRACKED_COLUMNS, "source_row_no", *validity_columns
    )


def _build_sliced_versions(states: DataFrame) -> DataFrame:
    sliced = sort_rows(states, ["show_id", *STATE_ORDER]).withColumn(
        "slice", expr(PARTITION_ID_EXPR)
    )
    last_values = sliced.groupBy(_SLICE_KEYS).agg(
        *aliased_columns(last=f"max_by({_TRACKED_VALUES_EXPR}, position)")
    )
    boundaries = materialize(
        last_values.select(
            *_SLICE_KEYS,
            *aliased_columns(values_before=f"lag(last) {_CROSS_SLICE_WINDOW}"),
        )
    )
    changes = materialize(
        _detect_changes(
            sliced.join(boundaries, _SLICE_KEYS), _SLICE_KEYS, "values_before"
        )
    )

    slice_stats = changes.groupBy(_SLICE_KEYS).agg(
        *aliased_columns(n="count(*)", first=f"min({_STATE_ORDER_EXPR})")
    )
    boundary_columns = aliased_columns(
        n_before=f"sum(n) {_CROSS_SLICE_WINDOW} - n",
        moment_after=f"lead(first) {_CROSS_SLICE_WINDOW}",
    )
    with_offsets = changes.join(
        materialize(slice_stats.select(*_SLICE_KEYS, *boundary_columns)), _SLICE_KEYS
    )
    return _build_versions(with_offsets, _SLICE_KEYS, "n_before", "moment_after")


def build_title_versions(
    states: DataFrame, hot_rows: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return one row per version of the materialized ``states``, with its ``version_no`` and validity period.

    Reverting to earlier values creates a new version, and zero-duration versions are kept. ``valid_from`` is null for
    a stored row or one without a timestamp, so a null ``valid_to`` alone does not imply ``is_current``.
    Titles with more than ``hot_rows`` states are sliced to mitigate skew, which does not affect the result.
    """
    hot_keys = find_hot_keys(states, "show_id", states.count(), hot_rows)
    non_hot_states = (
        states if hot_keys is None else states.join(hot_keys, "show_id", "left_anti")
    )
    versions = _build_versions(
        _detect_changes(non_hot_states, ["show_id"]), ["show_id"]
    )
    return (
        versions
        if hot_keys is None
        else versions.union(
            _build_sliced_versions(states.join(hot_keys, "show_id", "left_semi"))
        )
    )


def extend(
    ledger: Ledger,
    new_states: DataFrame,
    version: Version,
    hot_rows: int = HOT_KEY_THRESHOLD,
) -> Ledger:
    """Merge the materialized ``new_states``, including late-arriving ones, into a ledger of title versions.

    Only the affected titles are recomputed. A state identical to the previous one stays in the ledger with a null
    ``version_no``, because a late-arriving row may fall between the two and make it the start of a version.
    """
    affected_ids = materialize(new_states.select("show_id").distinct())
    existing_states = (
        ledger.rows(affected_ids)
        .withColumnRenamed("valid_from", "sent_at")
        .select(STATE_SCHEMA.names)
    )
    states = materialize(
        existing_states.unionByName(new_states.select(STATE_SCHEMA.names))
    )
    versions = materialize(build_title_versions(states, hot_rows))
    order_key = "struct(valid_from, source_row_no) AS moment"
    keyed_states = states.withColumnRenamed("sent_at", "valid_from").selectExpr(
        "*", order_key
    )
    unchanged_states = keyed_states.join(
        versions.selectExpr("show_id", order_key), ["show_id", "moment"], "left_anti"
    ).drop("moment")
    return ledger.replace(
        affected_ids, union_by_name([versions, unchanged_states]), version
    )


def snapshot_as_of(versions: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the titles as of ``timestamp``, reflecting all rows sent up to then or at an unknown time."""
    has_started = col("valid_from").isNull() | (col("valid_from") <= timestamp)
    return versions.filter(
        has_started & (col("is_current") | (col("valid_to") > timestamp))
    ).select(TITLE_SCHEMA.names)
