"""Jobs that track title history as validity periods (SCD Type 2) and as table versions with bounded retention."""

from contextlib import ExitStack
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, expr, lit

from reelshelf.catalog import INT, schema
from reelshelf.functions.formulas import aliased_columns
from reelshelf.operators import history
from reelshelf.operators.validation import (
    LOAD_RULES,
    filter_valid_rows,
    get_invalid_rows,
)
from reelshelf.sources import retention
from reelshelf.sources.retention import AppendLog, MaintenanceReport
from reelshelf.sources.tables import read_delivery, read_titles
from reelshelf.sources.versions import Version, Versions, resolve_output
from reelshelf.sources.workspace import materialize, temporary_tables
from reelshelf.streaming.feeds import get_latest_titles_table

# Week start (Monday) in days since the Unix epoch (a Thursday), so it is independent of the session time zone.
_WEEK_START_EXPR = "int(floor((unix_seconds(sent_at) / 86400 + 3) / 7) * 7 - 3)"
_LOG_SCHEMA = schema(history.STATE_SCHEMA, version_no=INT)


def title_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish every version of each stored or delivered title, with its validity period."""
    with resolve_output(spark, out_dir, "history").new() as version, temporary_tables(
        spark
    ):
        incoming_df = materialize(
            history.delivery_to_states(read_delivery(spark, data_dir))
        )
        states_df = history.titles_to_states(read_titles(spark, data_dir)).union(
            filter_valid_rows(incoming_df, LOAD_RULES)
        )
        tables = {
            "history": history.build_title_versions(states_df),
            "rejected": get_invalid_rows(incoming_df, LOAD_RULES),
        }
        return version.write_all(tables)["history"]


class _TitleSnapshotTable:
    """Versioned titles table, with one version per batch in ``titles`` and a write-ahead log of batches in ``log``.

    Each version stores a ``journal`` of all commits so far, so the history remains available after versions expire.
    """

    def __init__(self, root: Versions, snapshot_every: int):
        self.versions = root.child("titles")
        self.log = AppendLog(root.child("log"))
        self._table = replace(
            get_latest_titles_table(self.versions), snapshot_every=snapshot_every
        )

    def journal(self) -> list[dict]:
        current_version = self.versions.current()
        return current_version.read_note("journal") if current_version else []

    @staticmethod
    def _count(titles_df: DataFrame) -> dict:
        return (
            titles_df.selectExpr(
                "count(*) AS n_titles", "count(source_row_no) AS n_delivered"
            )
            .first()
            .asDict()
        )

    def _note(self, version: Version, batch: dict | None) -> None:
        entry = {
            "version_no": version.number,
            "batch": batch,
            **self._count(self._table.read(version)),
        }
        version.write_note("journal", [*self.journal(), entry])

    def start_from(self, titles_df: DataFrame) -> None:
        self.log.declare()
        if self.versions.current() is None:
            with self.versions.new(0) as version:
                version.write("snapshot", history.titles_to_states(titles_df))
                self._note(version, None)

    def append(self, batch: dict, batch_df: DataFrame) -> None:
        """Append a batch to the log. Batches are published from the log, so an interrupted run loses no data."""
        with self.log.batches.new() as log_entry:
            log_entry.write(
                "rows",
                batch_df.withColumn("version_no", lit(log_entry.number)).select(
                    _LOG_SCHEMA.names
                ),
            )
            log_entry.write_note("batch", batch)

    def publish_logged(self) -> None:
        """Publish the latest logged batch as the next version, unless it is already published."""
        log_entry = self.log.batches.current()
        if log_entry and log_entry.number > self.versions.current().number:
            with self.versions.new(log_entry.number) as version:
                self._table.merge(log_entry.read("rows", _LOG_SCHEMA), version)
                self._note(version, log_entry.read_note("batch"))

    def describe(self, n_retained: int) -> DataFrame:
        """Return one row per version ever published, recomputing the counts of unexpired versions."""
        committed = self.versions.committed()
        expired = self.versions.expired()
        rows = []
        for entry in self.journal():
            version_no = entry["version_no"]
            week = (entry["batch"] or {}).get("week")
            state = (
                "expired"
                if version_no in expired
                else "kept" if version_no > max(committed) - n_retained else "held"
            )
            counts = (
                entry
                if version_no in expired
                else self._count(self._table.read(committed[version_no]))
            )
            rows.append(
                (version_no, week, state, counts["n_titles"], counts["n_delivered"])
            )
        schema_ddl = "version_no int, week_start int, state string, n_titles long, n_delivered long"
        log_counts_df = (
            self.log.read("rows", _LOG_SCHEMA)
            .groupBy("version_no")
            .agg(*aliased_columns(n_logged="count(*)"))
        )
        versions_df = self.versions.spark.createDataFrame(rows, schema_ddl).join(
            log_counts_df, "version_no", "left"
        )
        return versions_df.withColumn(
            "week_start", date_from_unix_date("week_start")
        ).fillna({"n_logged": 0})


def _summarize_weekly_batches(df: DataFrame) -> list[dict]:
    """Return the row count and checksum of each ``week``, null first, used to detect already applied batches."""
    agg_cols = aliased_columns(
        n_rows="count(*)",
        checksum=f"bit_xor(xxhash64({', '.join(history.STATE_SCHEMA.names)}))",
    )
    return [
        batch.asDict()
        for batch in df.groupBy("week").agg(*agg_cols).orderBy("week").collect()
    ]


def _build_storage_report(
    spark: SparkSession, steps: list[MaintenanceReport]
) -> DataFrame:
    schema_ddl = """
        step_no int, path string, files_before long, bytes_before long, files_after long, bytes_after long,
        reclaimable array<string>"""
    rows = [
        (step_no, step.path, *step.before, *step.after, step.reclaimable)
        for step_no, step in enumerate(steps, 1)
    ]
    return spark.createDataFrame(rows, schema_ddl).coalesce(1)


def maintain_versions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_retained: int = retention.N_RETAINED_VERSIONS,
    pinned_version: int = 1,
    snapshot_every: int = 3,
) -> DataFrame:
    """Publish a titles version for each week of the delivery, expire old versions, and report each version's state.

    Retains the latest ``n_retained`` versions plus ``pinned_version``, which a reader holds open from its publication
    until the run ends. Weekly batches are also appended to a log, which is then compacted. Batches already applied in
    ``out_dir`` are skipped. File counts and bytes before and after each step are written to the ``storage`` table in
    its ``report`` subdirectory.
    """
    root = resolve_output(spark, out_dir, "versions")
    titles_table = _TitleSnapshotTable(root, snapshot_every)
    steps = []

    def publish_and_expire(reader_stack: ExitStack) -> None:
        titles_table.publish_logged()
        if (
            pinned_version
            in titles_table.versions.committed().keys()
            - titles_table.versions.expired().keys()
        ):
            reader_stack.enter_context(
                retention.reading(titles_table.versions, pinned_version)
            )
        steps.append(retention.expire(titles_table.versions, n_retained))

    with ExitStack() as reader_stack, temporary_tables(spark):
        incoming_df = filter_valid_rows(
            history.delivery_to_states(read_delivery(spark, data_dir)), LOAD_RULES
        )
        incoming_df = materialize(
            incoming_df.withColumn("week", expr(_WEEK_START_EXPR)),
            partition_by=["week"],
        )
        titles_table.start_from(read_titles(spark, data_dir))
        publish_and_expire(reader_stack)
        applied_batches = [entry["batch"] for entry in titles_table.journal()]
        for batch in _summarize_weekly_batches(incoming_df):
            if batch not in applied_batches:
                titles_table.append(
                    batch, incoming_df.filter(col("week").eqNullSafe(batch["week"]))
                )
                publish_and_expire(reader_stack)
        steps.append(titles_table.log.compact())
        report = {
            "versions": titles_table.describe(n_retained),
            "storage": _build_storage_report(spark, steps),
        }
        versions_df = root.child("report").publish(report)["versions"]
    retention.expire(root.child("report"), n_retained)
    return versions_df
