"""Retention for output directories: expire superseded versions and compact appended batches.

A reader acquires a lease on its version and then checks for an expiry marker. Expiry writes a marker and then checks
for leases. Whichever runs second sees the other, so files in use are never deleted and no lock is needed::

    out_dir/_readers/0000000001-5f1c...@<lease expiry time>-...
    out_dir/_expired/0000000002-77ab...

Every step is idempotent, so an interrupted run is completed by the next. A process only deletes files that it wrote.
Files left by earlier processes are reported as ``reclaimable``, for the storage system's own cleanup.
"""

import logging
import time
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import timedelta
from itertools import count
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reelshelf.sources import files
from reelshelf.sources.files import DiskUsage
from reelshelf.sources.versions import Version, Versions

log = logging.getLogger(__name__)

N_RETAINED_VERSIONS = 2
# A reader that has not released its lease after this long is assumed to have died.
LEASE_DURATION = timedelta(days=1)
TARGET_FILE_BYTES = 128 << 20


class VersionExpiredError(LookupError):
    """Raised when the requested version has expired and can no longer be opened."""


class MaintenanceReport(NamedTuple):
    """An output directory's disk usage before and after maintenance, plus unused paths written by other processes."""

    path: str
    before: DiskUsage
    after: DiskUsage
    reclaimable: list[str]


@contextmanager
def _acquire_lease(version: Version, lease: timedelta) -> Iterator[Version]:
    spark = version.spark
    expires_at = int(time.time() + lease.total_seconds())
    lease_path = files.new_owned_path(
        f"{version.parent}/_readers", f"{version.name}@{expires_at}"
    )
    files.touch(spark, lease_path)
    try:
        if files.exists(spark, f"{version.parent}/_expired/{version.name}"):
            raise VersionExpiredError(
                f"Version {version.number} of {version.parent} has expired. Open a newer one."
            )
        yield version
    finally:
        files.remove_owned_path(spark, lease_path)


@contextmanager
def reading(
    versions: Versions, number: int | None = None, lease: timedelta = LEASE_DURATION
) -> Iterator[Version]:
    """Yield a version (the latest by default), protected from expiry until the block exits or the ``lease`` ends."""
    version = versions.current() if number is None else versions.committed().get(number)
    if version is None:
        raise LookupError(f"No such version was published in {versions.path}.")
    with _acquire_lease(version, lease):
        yield version


def held(versions: Versions) -> set[int]:
    """Return the version numbers that have an active reader lease."""
    leases = (
        name.split("@")
        for name in files.list_names(versions.spark, f"{versions.path}/_readers")
    )
    return {
        int(name.partition("-")[0])
        for name, expiry in leases
        if int(expiry.partition("-")[0]) > time.time()
    }


def _expire_versions(versions: Versions, version_numbers: Iterable[int]) -> list[str]:
    """Expire the given versions unless leased, delete files no live version needs, and return reclaimable paths."""
    spark = versions.spark
    committed = versions.committed()
    for number in set(version_numbers) - versions.expired().keys() - held(versions):
        files.touch(spark, f"{versions.path}/_expired/{committed[number].name}")

    deletable_numbers = versions.expired().keys() - held(versions)
    live_versions = (
        version
        for number, version in versions.committed().items()
        if number not in deletable_numbers
    )
    referenced_tables = {
        (source_version.path, table)
        for version in live_versions
        for source_version, table in version.borrowed()
    }
    existing_names = set(files.list_names(spark, versions.path))
    reclaimable = []
    for version_dir in (
        candidate.path
        for candidate in committed.values()
        if candidate.number in deletable_numbers and candidate.name in existing_names
    ):
        # A table's metadata files are prefixed with its name and are retained with it.
        entries = files.list_names(spark, version_dir)
        retained_entries = [
            name
            for name in entries
            if (version_dir, name.partition(".")[0]) in referenced_tables
        ]
        if not files.remove_owned_path(spark, version_dir, sparing=retained_entries):
            reclaimable += (
                [
                    f"{version_dir}/{name}"
                    for name in entries
                    if name not in retained_entries
                ]
                if retained_entries
                else [version_dir]
            )
    return reclaimable


def _build_maintenance_report(
    versions: Versions, usage_before: DiskUsage, reclaimable: list[str]
) -> MaintenanceReport:
    usage_after = files.get_disk_usage(versions.spark, versions.path)
    log.info(
        "%s had %d files of %d bytes, and has %d of %d",
        versions.path,
        *usage_before,
        *usage_after,
    )
    return MaintenanceReport(versions.path, usage_before, usage_after, reclaimable)


def expire(versions: Versions, n_kept: int = N_RETAINED_VERSIONS) -> MaintenanceReport:
    """Expire all versions except the latest ``n_kept`` and any that are leased. Tables they reference are retained."""
    if n_kept < 1:
        raise ValueError("The newest version must be kept.")
    if AppendLog(versions).is_declared():
        raise ValueError(
            f"The batches in {versions.path} add up, so none is superseded. Compact them instead."
        )
    usage_before = files.get_disk_usage(versions.spark, versions.path)
    return _build_maintenance_report(
        versions,
        usage_before,
        _expire_versions(versions, list(versions.committed())[:-n_kept]),
    )


def _total_bytes(versions: Sequence[Version]) -> int:
    return sum(
        files.get_disk_usage(version.spark, version.path).n_bytes
        for version in versions
    )


def _compact_tables(parts: Sequence[Version]) -> dict[str, DataFrame]:
    """Read each table from all ``parts``, coalesced to about ``TARGET_FILE_BYTES`` per partition."""
    spark, paths_by_table = parts[0].spark, {}
    for part in parts:
        for entry in files.list_names(spark, part.path):
            if entry.endswith(".parquet"):
                paths_by_table.setdefault(entry.removesuffix(".parquet"), []).append(
                    f"{part.path}/{entry}"
                )
    bytes_by_table = {
        table: sum(files.get_disk_usage(spark, path).n_bytes for path in paths)
        for table, paths in paths_by_table.items()
    }
    return {
        table: spark.read.parquet(*paths).coalesce(
            ceil(bytes_by_table[table] / TARGET_FILE_BYTES)
        )
        for table, paths in paths_by_table.items()
    }


def compact(versions: Versions) -> None:
    """Republish the current version's tables if compaction reduces the file count.

    Versions with metadata files, exports or partition directories are skipped to preserve their file layout.
    """
    current = versions.current()
    if current is None or not all(
        name.endswith(".parquet")
        for name in files.list_names(current.spark, current.path)
    ):
        return
    tables = _compact_tables([current])
    input_files = [file for df in tables.values() for file in df.inputFiles()]
    is_unpartitioned = all(
        file.rpartition("/")[0].endswith(".parquet") for file in input_files
    )
    if is_unpartitioned and sum(
        df.rdd.getNumPartitions() for df in tables.values()
    ) < len(input_files):
        versions.publish(tables)


@dataclass(frozen=True)
class AppendLog:
    """Append-only tables. Consecutive ``batches`` are compacted into a *run*, numbered after its last batch."""

    batches: Versions

    @property
    def _runs(self) -> Versions:
        return self.batches.child("_compacted")

    def is_declared(self) -> bool:
        return files.exists(self.batches.spark, f"{self.batches.path}/_appended")

    def declare(self) -> None:
        """Mark the directory as an append log, so older batches are never treated as superseded versions."""
        if not self.is_declared():
            files.touch(self.batches.spark, f"{self.batches.path}/_appended")

    def parts(self) -> list[Version]:
        """Return the compacted runs followed by the later batches. Together they contain every row exactly once."""
        runs = self._runs.committed()
        run_number = max(runs, default=-1)
        parts = [
            batch
            for number, batch in self.batches.committed().items()
            if number > run_number
        ]
        while run_number in runs:
            parts.insert(0, runs[run_number])
            run_number = runs[run_number].read_note("previous_run")
        # A run's metadata is missing if it was merged into another run after the listing, so retry.
        return self.parts() if run_number is None else parts

    def read(
        self, table: str, schema: StructType, parts: Sequence[Version] | None = None
    ) -> DataFrame:
        """Read all rows appended to ``table`` so far, or only those in the ``parts`` yielded by ``reading``."""
        paths = (
            part.path_of(table) for part in (self.parts() if parts is None else parts)
        )
        return self.batches.spark.read.schema(schema).parquet(*paths)

    @contextmanager
    def reading(self, lease: timedelta = LEASE_DURATION) -> Iterator[list[Version]]:
        """Lease and yield the current ``parts``, which remain readable if a compaction runs during the block."""
        with ExitStack() as leases:
            for n_failures in count():
                try:
                    parts = [
                        leases.enter_context(_acquire_lease(part, lease))
                        for part in self.parts()
                    ]
                    break
                except VersionExpiredError:
                    # A compaction ran between listing the parts and acquiring the lease. Retry once.
                    if n_failures:
                        raise
            yield parts

    def compact(self) -> MaintenanceReport:
        """Compact the batches since the last run into a new run, and expire the batches and runs it replaces.

        Preceding runs under twice the new run's size are merged into it. This keeps both the number of runs and the
        number of times a row is rewritten logarithmic in the size of the log.
        """
        usage_before = files.get_disk_usage(self.batches.spark, self.batches.path)
        parts = self.parts()
        runs = [part for part in parts if part.parent == self._runs.path]
        if parts_to_merge := parts[len(runs) :]:
            while runs and _total_bytes(runs[-1:]) < 2 * _total_bytes(parts_to_merge):
                parts_to_merge.insert(0, runs.pop())
            with self._runs.new(parts_to_merge[-1].number) as run:
                run.write_all(_compact_tables(parts_to_merge))
                run.write_note("previous_run", runs[-1].number if runs else -1)
            runs.append(run)
        live_run_numbers = {run.number for run in runs}
        compacted_range = range(max(live_run_numbers, default=-1) + 1)
        reclaimable = _expire_versions(
            self.batches,
            (
                number
                for number in self.batches.committed()
                if number in compacted_range
            ),
        )
        reclaimable += _expire_versions(
            self._runs,
            {number for number in self._runs.committed() if number in compacted_range}
            - live_run_numbers,
        )
        return _build_maintenance_report(self.batches, usage_before, reclaimable)


def run_maintenance(
    root: Versions, n_kept: int = N_RETAINED_VERSIONS
) -> list[MaintenanceReport]:
    """Recursively compact and expire every output at or below ``root``: stores, reports, indexes and stream outputs."""
    names = files.list_names(root.spark, root.path)
    if "_committed" not in names:
        children = (
            root.child(name)
            for name in names
            if not name.startswith("_") and "." not in name
        )
        subdirs = (
            child
            for child in children
            if files.get_status(root.spark, child.path).is_folder
        )
        return [
            report for subdir in subdirs for report in run_maintenance(subdir, n_kept)
        ]
    if AppendLog(root).is_declared():
        return [AppendLog(root).compact()]
    usage_before = files.get_disk_usage(root.spark, root.path)
    # Streams number their versions by micro-batch, so compaction must not insert an extra version.
    if "_checkpoint" not in names:
        compact(root)
    return [expire(root, n_kept)._replace(before=usage_before)]
