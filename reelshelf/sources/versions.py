"""Atomic publishing of multiple tables.

Overwriting in place would destroy the last good result before the next one is complete. Each
run therefore writes to a new subfolder and then creates an empty commit marker with the same name::

    out_dir/0000000001-5f1c.../titles.parquet
    out_dir/_committed/0000000001-5f1c...

Readers resolve versions through the markers, so they never see partial output from a failed run. Superseded
versions stay readable for jobs that are still using them, until ``retention.py`` marks them in ``out_dir/_expired``.
"""

import logging
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelshelf.sources import files
from reelshelf.sources.tables import TableFolder
from reelshelf.sources.workspace import new_folder_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Version(TableFolder):
    """The tables written by a single run or micro-batch."""

    number: int

    @classmethod
    def at(cls, spark: SparkSession, parent: str, name: str) -> "Version":
        return cls(spark, f"{parent}/{name}", int(name.partition("-")[0]))

    @property
    def parent(self) -> str:
        return self.path.rpartition("/")[0]

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def borrow(self, tables: Iterable[tuple["Version", str]]) -> None:
        """Record dependencies on tables from earlier versions, so they are retained as long as this version is."""
        self.write_note(
            "borrowed", [(version.name, table) for version, table in tables]
        )

    def borrowed(self) -> list[tuple["Version", str]]:
        """Return the dependencies recorded by ``borrow``, in their original order."""
        return [
            (self.at(self.spark, self.parent, name), table)
            for name, table in self.read_note("borrowed") or ()
        ]


@dataclass(frozen=True)
class Versions:
    """The numbered versions under one output folder."""

    spark: SparkSession
    path: str

    def child(self, name: str) -> "Versions":
        """Return an independently versioned subfolder."""
        return Versions(self.spark, f"{self.path}/{name}")

    def _marked(self, marker_dir: str) -> dict[int, Version]:
        names = files.list_names(self.spark, f"{self.path}/{marker_dir}")
        return {
            version.number: version
            for version in (Version.at(self.spark, self.path, name) for name in names)
        }

    def committed(self) -> dict[int, Version]:
        """Return all committed versions, including expired ones, keyed by number, oldest first."""
        return self._marked("_committed")

    def expired(self) -> dict[int, Version]:
        """Return the committed versions that have expired and can no longer be read."""
        return self._marked("_expired")

    def current(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return next(reversed(self.committed().values()), None)

    @contextmanager
    def new(self, number: int | None = None) -> Iterator[Version]:
        """Yield an empty version that is committed if the block succeeds and deleted if it raises."""
        if number is None:
            number = max(self.committed(), default=0) + 1
        version = Version(
            self.spark, files.new_owned_path(self.path, f"{number:010d}"), number
        )
        try:
            yield version
        except Exception:
            files.remove_owned_path(self.spark, version.path)
            raise
        files.touch(self.spark, f"{self.path}/_committed/{version.name}")
        log.info("Published %s", version.path)

    def publish(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Commit ``tables`` as the new current version and return the written tables."""
        with self.new() as version:
            return version.write_all(tables)


def resolve_output(spark: SparkSession, out_dir: str | None, label: str) -> Versions:
    """Return a job's output location: ``out_dir`` if given, otherwise a new folder on shared storage."""
    return Versions(spark, out_dir or new_folder_path(spark, label))
