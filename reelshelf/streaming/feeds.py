"""Streaming sinks, each bound to an output folder: ``start`` launches the query and ``read`` returns its result.

None uses a watermark, because the catalog must accept arbitrarily late rows. State is either a small
aggregate or the output table itself, so it does not accumulate on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType

from reelshelf.catalog import (
    CLEAN_SCHEMA,
    INT,
    LONG,
    RAW_SCHEMA,
    RECORD_SCHEMA,
    TEXT,
    schema,
)
from reelshelf.operators import cleaning, history, search, validation
from reelshelf.operators.indexes import InvertedIndex
from reelshelf.operators.ledger import Ledger
from reelshelf.session import run_concurrently
from reelshelf.sources import csv_delivery
from reelshelf.sources.retention import AppendLog
from reelshelf.sources.versions import Version, Versions
from reelshelf.sources.workspace import scratch
from reelshelf.streaming import sinks

_COUNT_COLUMNS = ("n_records", "n_accepted", "n_rejected", "n_skipped", "n_undated")
_SEARCH_RESULT_SCHEMA = schema(
    request_id=LONG, rank=INT, show_id=TEXT, title=TEXT, score=DoubleType()
)


@dataclass(frozen=True)
class CsvIngestSink:
    """Parses streaming CSV records and appends typed rows, rejected records and per-file counts."""

    target: Versions

    def start(self, records: DataFrame, interval: str | None = None) -> StreamingQuery:
        AppendLog(self.target).declare()
        return sinks.start(
            csv_delivery.parse_records(records), self.target, self._write, interval
        )

    def _write(self, batch: DataFrame, version: Version) -> None:
        with scratch(version.spark) as persist:
            parsed = persist(batch)
            version.write_all(
                {
                    "accepted": csv_delivery.get_accepted_rows(parsed),
                    "rejected": csv_delivery.get_rejected_records(parsed),
                    "tally": csv_delivery.tally(parsed),
                }
            )

    def accepted(self) -> DataFrame:
        return sinks.read_appended(
            self.target,
            "accepted",
            schema(schema(record_no=LONG, file_name=TEXT), RAW_SCHEMA),
        )

    def rejected(self) -> DataFrame:
        return sinks.read_appended(
            self.target, "rejected", schema(RECORD_SCHEMA, reason=TEXT)
        )

    def read(self) -> DataFrame:
        """Return the record counts for each file, summed across micro-batches."""
        batch_counts = sinks.read_appended(
            self.target,
            "tally",
            schema(file_name=TEXT, **dict.fromkeys(_COUNT_COLUMNS, LONG)),
        )
        return batch_counts.groupBy("file_name").agg(
            *(F.sum(column).alias(column) for column in _COUNT_COLUMNS)
        )


@dataclass(frozen=True)
class CleanCatalogSink:
    """Maintains the clean catalog: the row with the lowest ``row_no`` for each id, provided it is valid.

    An invalid first row stays in the table but is filtered out on read, so a later duplicate cannot replace it.
    """

    target: Versions

    @property
    def _first_rows(self) -> sinks.MergedTable:
        return sinks.MergedTable(
            self.target, schema(CLEAN_SCHEMA, row_no=LONG), precedence="~row_no"
        )

    def start(
        self, raw_titles: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return sinks.start(
            cleaning.clean_rows(raw_titles, keep_repeats=True),
            self.target,
            self._write,
            interval,
        )

    def _write(self, batch: DataFrame, version: Version) -> None:
        version.write(
            "quarantine", cleaning.quarantined(self._first_rows.merge(batch, version))
        )

    def quarantined(self) -> DataFrame:
        """Return the first rows that are invalid. Per-batch quarantine tables may also contain superseded rows."""
        return cleaning.quarantined(self._first_rows.read())

    def read(self) -> DataFrame:
        return cleaning.accepted(self._first_rows.read())


def get_latest_titles_table(target: Versions) -> sinks.MergedTable:
    """Return the table holding each title's latest state according to ``history.STATE_ORDER``."""
    return sinks.MergedTable(
        target,
        history.STATE_SCHEMA,
        precedence=f"struct({', '.join(history.STATE_ORDER)})",
    )


@dataclass(frozen=True)
class TitleUpsertSink:
    """Upserts new titles and corrections into a copy of the stored titles, keeping the most recently sent version."""

    target: Versions

    @property
    def _titles(self) -> sinks.MergedTable:
        return get_latest_titles_table(self.target)

    def start(
        self,
        stored_titles: DataFrame,
        raw_titles: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        self._titles.start_from(history.titles_to_states(stored_titles))
        return sinks.start(
            history.delivery_to_states(raw_titles), self.target, self._write, interval
        )

    def _write(self, batch: DataFrame, version: Version) -> None:
        run_concurrently(
            batch.sparkSession,
            lambda: self._titles.merge(
                validation.filter_valid_rows(batch, validation.LOAD_RULES), version
            ),
            lambda: version.write(
                "rejected", validation.get_invalid_rows(batch, validation.LOAD_RULES)
            ),
        )

    def read(self) -> DataFrame:
        """Return the merged titles with their ``source_row_no``, which is null if the stored row was kept."""
        return self._titles.read().drop("sent_at")


@dataclass(frozen=True)
class TitleHistorySink:
    """Maintains each title's version history (SCD Type 2). A late row splits the validity period it falls in."""

    target: Versions

    def start(
        self,
        stored_titles: DataFrame,
        raw_titles: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        if self.target.current() is None:
            with self.target.new(0) as version:
                Ledger.start(
                    history.build_title_versions(
                        history.titles_to_states(stored_titles)
                    ),
                    version,
                )
        return sinks.start(
            history.delivery_to_states(raw_titles), self.target, self._write, interval
        )

    def _write(self, batch: DataFrame, version: Version) -> None:
        ledger = Ledger.open(self.target.current())
        with scratch(version.spark) as persist:
            states = persist(batch)
            run_concurrently(
                version.spark,
                lambda: history.extend(
                    ledger,
                    validation.filter_valid_rows(states, validation.LOAD_RULES),
                    version,
                ),
                lambda: version.write(
                    "rejected",
                    validation.get_invalid_rows(states, validation.LOAD_RULES),
                ),
            )

    def read(self) -> DataFrame:
        """Return the title versions so far, in the format of ``history.build_title_versions``."""
        return (
            Ledger.open(self.target.current()).rows().filter("version_no IS NOT NULL")
        )


@dataclass(frozen=True)
class RunningTotalsSink:
    """Publishes a small streaming aggregate from Spark's state store after each batch, in complete output mode.

    A query keeps one state store per shuffle partition, so build ``totals`` in a session from
    ``create_isolated_session`` with few shuffle partitions.
    """

    target: Versions
    totals: DataFrame

    def start(self, interval: str | None = None) -> StreamingQuery:
        return sinks.start(
            self.totals, self.target, self._write, interval, output_mode="complete"
        )

    def _write(self, batch: DataFrame, version: Version) -> None:
        version.write("totals", batch)

    def read(self) -> DataFrame:
        return sinks.read_latest(self.target, "totals", self.totals.schema)


@dataclass(frozen=True)
class SearchResultsSink:
    """Serves streaming search requests from a read-only index."""

    target: Versions

    def start(
        self,
        index: InvertedIndex,
        titles: DataFrame,
        requests: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        def write_results(batch: DataFrame, version: Version) -> None:
            version.write(
                "answers",
                titles.join(search.best_hits(index, batch), "show_id").select(
                    *_SEARCH_RESULT_SCHEMA.names
                ),
            )

        AppendLog(self.target).declare()
        return sinks.start(
            requests.filter("page = 'search'"), self.target, write_results, interval
        )

    def read(self) -> DataFrame:
        return sinks.read_appended(self.target, "answers", _SEARCH_RESULT_SCHEMA)
