"""Track each title's contribution to a published result, so that a delivery can retract the rows it replaces.

Rows are stored in immutable segments. A new version references the earlier segments and adds one with the rows of
the changed titles, plus tombstones that mask changed and withdrawn titles in the earlier segments. Writes are
therefore proportional to the size of the change, until the segment count reaches the limit and triggers compaction.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from reelshelf.functions.formulas import aliased_columns
from reelshelf.operators.combine import union_with_label, union_by_name
from reelshelf.sources.buckets import BucketSpec
from reelshelf.sources.tables import COMPACT_PARQUET_OPTIONS, TableFolder
from reelshelf.sources.versions import Version
from reelshelf.sources.workspace import PersistFn

MAX_SEGMENTS = 8


@dataclass(frozen=True)
class LedgerDelta:
    """The difference between incoming rows and the ledger's rows for a set of titles. Falsy if nothing changed.

    ``differences`` holds added rows with a ``sign`` of 1 and removed rows with -1. ``titles`` holds the
    ``show_id`` and an ``is_new`` flag for each of the ``n_changed`` affected titles. Of those, ``n_new`` are new
    and ``n_gone`` have no rows left.
    """

    rows: DataFrame
    differences: DataFrame
    titles: DataFrame
    n_changed: int
    n_new: int
    n_gone: int

    def __bool__(self) -> bool:
        return self.n_changed > 0


@dataclass(frozen=True)
class Ledger:
    """The versions that hold a ``segment``, oldest first. All but the first also have ``tombstones``."""

    layers: tuple[Version, ...]

    @staticmethod
    def start(
        rows: DataFrame, folder: TableFolder, n_buckets: int | None = None
    ) -> DataFrame:
        """Write a new ledger's first segment, with at least one row per ``show_id``, and return the written rows.

        With ``n_buckets`` the segment is bucketed, so lookups of any number of titles do not shuffle it again.
        """
        if n_buckets is None:
            return folder.write("segment", rows, **COMPACT_PARQUET_OPTIONS)
        bucket_spec = BucketSpec("show_id", n_buckets, sort_by=["show_id"])
        folder.write_buckets("segment", bucket_spec.deal(rows), bucket_spec)
        return folder.read("segment")

    @classmethod
    def open(cls, version: Version) -> "Ledger":
        return cls(
            (
                *(
                    source_version
                    for source_version, table in version.borrowed()
                    if table == "segment"
                ),
                version,
            )
        )

    def rows(self, titles: DataFrame | None = None) -> DataFrame:
        """Return the live rows of ``titles`` (default: all), each from the latest segment that contains the title."""
        segments = (layer.read("segment") for layer in self.layers)
        *earlier, latest = (
            segment if titles is None else segment.join(titles, "show_id", "left_semi")
            for segment in segments
        )
        if not earlier:
            return latest
        numbered = union_by_name(
            segment.withColumn("segment_no", lit(index))
            for index, segment in enumerate(earlier)
        )
        tombstones = union_by_name(
            layer.read("tombstones").select(
                *aliased_columns(hidden_id="show_id", last_hidden=str(index))
            )
            for index, layer in enumerate(self.layers[1:])
        )
        live_rows = numbered.join(
            tombstones,
            expr("show_id = hidden_id AND segment_no <= last_hidden"),
            "left_anti",
        )
        return live_rows.drop("segment_no").unionByName(latest)

    def compare(
        self, rows: DataFrame, keep: PersistFn, withdrawn: DataFrame | None = None
    ) -> LedgerDelta:
        """Compute the delta from replacing each title's stored rows with those in ``rows``, which must be unique.

        A ``withdrawn`` title that is not in ``rows`` loses all its rows. It is ignored if it is not in the ledger.
        """
        new_rows = keep(rows)
        affected_ids = union_by_name(
            df.select("show_id") for df in (new_rows, withdrawn) if df is not None
        )
        # Only titles already in the ledger need comparing. Look them up by id alone, before shuffling any full rows.
        existing_ids = keep(self.rows(affected_ids).select("show_id").distinct())
        old_rows = keep(self.rows(existing_ids))
        incoming = new_rows.withColumn("sign", lit(1))
        signed_rows = union_by_name(
            [
                incoming.join(existing_ids, "show_id", "left_semi"),
                old_rows.withColumn("sign", lit(-1)),
            ]
        )
        net_changes = (
            signed_rows.groupBy(new_rows.columns)
            .agg(*aliased_columns(sign="sum(sign)"))
            .filter("sign != 0")
        )
        differences = keep(
            union_by_name(
                [net_changes, incoming.join(existing_ids, "show_id", "left_anti")]
            )
        )
        tagged_ids = union_with_label(
            "mark", {"old": old_rows, "new": new_rows, "changed": differences}
        ).select("show_id", "mark")
        change_flags = aliased_columns(
            differs="any(mark = 'changed')",
            is_new="every(mark != 'old')",
            is_gone="every(mark != 'new')",
        )
        changed_titles = keep(
            tagged_ids.groupBy("show_id")
            .agg(*change_flags)
            .filter("differs")
            .drop("differs")
        )
        counts = changed_titles.selectExpr(
            "count(*)", "count_if(is_new)", "count_if(is_gone)"
        ).first()
        unchanged_ids = keep(existing_ids.join(changed_titles, "show_id", "left_anti"))
        changed_rows = new_rows.filter("show_id IS NOT NULL").join(
            unchanged_ids, "show_id", "left_anti"
        )
        return LedgerDelta(changed_rows, differences, changed_titles, *counts)

    def apply(self, delta: LedgerDelta, version: Version) -> "Ledger":
        """Apply ``delta`` and write the updated ledger to a new ``version`` alongside the current one."""
        return self.replace(
            delta.titles.filter("NOT is_new").select("show_id"), delta.rows, version
        )

    def replace(
        self, tombstones: DataFrame, rows: DataFrame, version: Version
    ) -> "Ledger":
        """Delete the titles in ``tombstones`` and append ``rows``. Like ``apply``, but without computing a delta."""
        if len(self.layers) >= MAX_SEGMENTS:
            compacted = (
                self.rows().join(tombstones, "show_id", "left_anti").unionByName(rows)
            )
            self.start(
                compacted,
                version,
                (self.layers[0].read_note("segment.buckets") or {}).get("n_buckets"),
            )
        else:
            version.write_all(
                {"segment": rows, "tombstones": tombstones}, **COMPACT_PARQUET_OPTIONS
            )
            segments = ((layer, "segment") for layer in self.layers)
            version.borrow(
                [*segments, *((layer, "tombstones") for layer in self.layers[1:])]
            )
        return self.open(version)
