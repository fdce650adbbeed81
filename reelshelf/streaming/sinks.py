"""Exactly-once output. Each micro-batch commits one version, numbered from 1; version 0 holds the initial state."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelshelf.operators.combine import union_by_name
from reelshelf.operators.ranking import deduplicate_by_key
from reelshelf.sources import files
from reelshelf.sources.retention import AppendLog
from reelshelf.sources.versions import Version, Versions
from reelshelf.sources.workspace import temporary_tables


def start(
    stream: DataFrame,
    target: Versions,
    write_batch: Callable[[DataFrame, Version], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` to write each micro-batch to a new version of ``target``.

    Spark replays a batch if the query stopped before checkpointing its completion. An already committed batch
    is skipped, and files from an uncommitted attempt are never read, so no row is lost or duplicated.
    With an ``interval`` such as ``"1 minute"`` the query runs indefinitely; otherwise it stops once it has caught up.
    """
    checkpoint_dir = f"{target.path}/_checkpoint"
    committed_numbers = set(target.committed())
    if committed_numbers - {0} and not files.exists(target.spark, checkpoint_dir):
        raise RuntimeError(
            f"{checkpoint_dir} is missing, so new batches would be taken for committed ones and skipped."
        )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id + 1 in committed_numbers:
            # Consume the batch anyway: a stateful query saves its state only as its rows are consumed.
            batch.write.format("noop").mode("append").save()
            return
        with temporary_tables(target.spark), target.new(batch_id + 1) as version:
            write_batch(batch, version)

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).foreachBatch(commit_batch).start()


def _read_versions(
    spark: SparkSession, versions: Iterable[Version], table: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(
        *(version.path_of(table) for version in versions)
    )


def read_appended(target: Versions, table: str, schema: StructType) -> DataFrame:
    """Read the rows written to ``table`` by all committed batches."""
    return AppendLog(target).read(table, schema)


def read_latest(target: Versions, table: str, schema: StructType) -> DataFrame:
    """Read the rows written to ``table`` by the latest committed batch, if any."""
    return _read_versions(target.spark, filter(None, [target.current()]), table, schema)


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table that keeps the row with the highest ``precedence`` for each ``show_id``.

    A batch writes only its own ``changes``, so its cost does not grow with the table, and readers apply
    the changes to the latest ``snapshot``. Every ``snapshot_every`` batches they are compacted into a new one.
    The merge takes a maximum, so it is idempotent and independent of arrival order.
    """

    versions: Versions
    schema: StructType
    precedence: str
    snapshot_every: int = 16

    def _layers(
        self, as_of: Version | None = None
    ) -> tuple[list[Version], list[Version]]:
        """Return the latest snapshot version, if any, and the versions after it, up to ``as_of`` if given."""
        committed = list(self.versions.committed().values())
        committed = (
            [*(v for v in committed if v.number < as_of.number), as_of]
            if as_of
            else committed
        )
        for i in reversed(range(len(committed))):
            if committed[i].has("snapshot"):
                return [committed[i]], committed[i + 1 :]
        return [], committed

    def _winners(self, df: DataFrame) -> DataFrame:
        return deduplicate_by_key(
            df.selectExpr(*self.schema.names),
            ["show_id"],
            self.precedence,
            highest=True,
        )

    def _overlay(self, base: Sequence[Version], deltas: Sequence[Version]) -> DataFrame:
        snapshot = _read_versions(self.versions.spark, base, "snapshot", self.schema)
        changes = _read_versions(self.versions.spark, deltas, "changes", self.schema)
        join_condition = snapshot.show_id.eqNullSafe(changes.show_id)
        candidates = union_by_name(
            [snapshot.join(changes, join_condition, "left_semi"), changes]
        )
        return union_by_name(
            [
                snapshot.join(changes, join_condition, "left_anti"),
                self._winners(candidates),
            ]
        )

    def start_from(self, df: DataFrame) -> None:
        """Write ``df`` as the initial snapshot, unless the table already has a committed version."""
        if self.versions.current() is None:
            with self.versions.new(0) as version:
                version.write("snapshot", df.selectExpr(*self.schema.names))

    def merge(self, batch: DataFrame, version: Version) -> DataFrame:
        """Write a batch to its uncommitted ``version`` and return the batch's deduplicated rows."""
        changes = version.write("changes", self._winners(batch))
        base, deltas = self._layers()
        if version.number % self.snapshot_every == 0:
            version.write("snapshot", self._overlay(base, [*deltas, version]))
        else:
            version.borrow(
                [*((v, "snapshot") for v in base), *((v, "changes") for v in deltas)]
            )
        return changes

    def read(self, as_of: Version | None = None) -> DataFrame:
        """Read the table as of an already merged version, defaulting to the latest committed one."""
        return self._overlay(*self._layers(as_of))
