"""Test that retention bounds storage, protects active readers and never deletes files written by other processes."""

import shutil
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from reelshelf.plans import analytics, warehouse
from reelshelf.plans.versioning import maintain_versions
from reelshelf.sources import files, retention
from reelshelf.sources.retention import AppendLog, VersionExpiredError
from reelshelf.sources.store import Store
from reelshelf.sources.versions import Versions
from reelshelf.streaming import feeds
from reelshelf.streaming import jobs as stream_jobs
from tests.catalogs import make_raw_row, build_store_tables, sorted_tuples, write_tables
from tests.comparing import assert_same_rows, run_reference_query
from tests.failures import stopping_at


def publish(
    versions: Versions, batch_index: int, n_rows: int = 10, n_files: int = 1
) -> None:
    versions.publish(
        {
            "numbers": versions.spark.range(
                batch_index * n_rows, (batch_index + 1) * n_rows, numPartitions=n_files
            )
        }
    )


def count_data_files(folder: Path) -> int:
    return len(list(folder.rglob("part-*.parquet")))


def test_expire_bounds_storage_and_retains_leased_version(spark, tmp_path):
    versions = Versions(spark, str(tmp_path))
    publish(versions, 0)
    with retention.reading(versions) as leased_version:
        df = leased_version.read("numbers")
        for n in range(1, 8):
            publish(versions, n)
            result = retention.expire(versions)
            assert count_data_files(tmp_path) <= 3
        assert result.after.n_bytes < result.before.n_bytes and not result.reclaimable
        assert sorted_tuples(df) == [(n,) for n in range(10)]
    retention.expire(versions)
    assert count_data_files(tmp_path) == 2 and list(versions.expired()) == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    with pytest.raises(
        VersionExpiredError, match="Version 1 of .* has expired"
    ), retention.reading(versions, 1):
        pass
    with pytest.raises(LookupError, match="No such version"), retention.reading(
        versions, 9
    ):
        pass


def test_lease_acquired_during_expiry_prevents_file_deletion(
    spark, tmp_path, monkeypatch
):
    versions = Versions(spark, str(tmp_path))
    original_touch = files.touch
    reader = retention.reading(versions, 1)
    for n in range(2):
        publish(versions, n)

    def open_reader_before_expiry_marker(session, path: str) -> None:
        if "/_expired/" in path:
            reader.__enter__()
        original_touch(session, path)

    monkeypatch.setattr(files, "touch", open_reader_before_expiry_marker)
    retention.expire(versions, n_kept=1)
    assert count_data_files(tmp_path) == 2
    reader.__exit__(None, None, None)
    retention.expire(versions, n_kept=1)
    assert count_data_files(tmp_path) == 1


def test_expired_lease_does_not_retain_version(spark, tmp_path):
    versions = Versions(spark, str(tmp_path))
    publish(versions, 0)
    with retention.reading(versions, lease=timedelta(seconds=-1)):
        publish(versions, 1)
        retention.expire(versions, n_kept=1)
    assert list(versions.expired()) == [1]


def test_files_from_other_processes_are_reported_but_not_deleted(spark, tmp_path):
    for n in range(3):
        publish(Versions(spark, str(tmp_path / "own")), n)
    copied_versions = Versions(
        spark, str(shutil.copytree(tmp_path / "own", tmp_path / "inherited"))
    )
    result = retention.expire(copied_versions)
    assert (
        result.reclaimable == [copied_versions.expired()[1].path]
        and count_data_files(tmp_path / "inherited") == 3
    )


def test_log_compaction_bounds_run_count_with_active_reader(spark, tmp_path):
    log = AppendLog(Versions(spark, str(tmp_path)))
    schema = spark.range(0).schema
    log.declare()
    publish(log.batches, 0, n_rows=5_000, n_files=3)
    with stopping_at("numbers"):
        log.compact()
    with log.reading() as parts:
        first_batch_df = log.read("numbers", schema, parts)
        run_counts = []
        for n in range(1, 9):
            publish(log.batches, n, n_rows=5_000, n_files=3)
            log.compact()
            run_counts.append(len(log.parts()))
        assert first_batch_df.count() == 5_000 and 1 < max(run_counts) <= 3
    log.compact()
    assert count_data_files(tmp_path) == run_counts[-1]
    publish(log.batches, 9, n_rows=5_000)
    assert sorted_tuples(log.read("numbers", schema)) == [(n,) for n in range(50_000)]
    with pytest.raises(ValueError, match="Compact them instead"):
        retention.expire(log.batches)


def test_maintenance_shrinks_all_outputs_and_streams_can_resume(
    spark, awkward_dir, tmp_path
):
    output = Versions(spark, str(tmp_path / "out"))
    source_dir = tmp_path / "csv_records.parquet"
    store_tables = Store.read(spark, awkward_dir).tables()
    output.child("store").publish(
        {name: df.repartition(3) for name, df in store_tables.items()}
    )
    for _ in range(2):
        analytics.run_analytics_library(
            spark, awkward_dir, output.child("library").path, keys=["top_genres"]
        )
    source_dir.mkdir()
    for name in ("a", "b"):
        shutil.copy(
            f"{awkward_dir}/csv_records.parquet", source_dir / f"{name}.parquet"
        )
    ingest_counts = sorted_tuples(
        stream_jobs.stream_csv_ingest(
            spark, str(tmp_path), output.child("ingest").path, batches=2
        )
    )
    upserted = sorted_tuples(
        stream_jobs.stream_upsert_titles(
            spark, awkward_dir, output.child("upserts").path, batches=2
        )
    )

    results = {
        Path(result.path).name: result
        for result in retention.run_maintenance(output, n_kept=1)
    }
    assert results.keys() == {"store", "top_genres", "ingest", "upserts"}
    assert all(
        result.after.n_bytes < result.before.n_bytes for result in results.values()
    )
    assert [
        count_data_files(tmp_path / "out" / name)
        for name in ("store", "library", "ingest")
    ] == [9, 1, 3]
    corpus = warehouse.title_corpus(spark, output.child("store").current().path)
    assert_same_rows(
        sorted_tuples(corpus), run_reference_query(awkward_dir, "title_corpus")
    )
    assert (
        sorted_tuples(feeds.TitleUpsertSink(output.child("upserts")).read()) == upserted
    )

    shutil.copy(f"{awkward_dir}/csv_records.parquet", source_dir / "c.parquet")
    resumed_counts = sorted_tuples(
        stream_jobs.stream_csv_ingest(
            spark, str(tmp_path), output.child("ingest").path, batches=2
        )
    )
    assert resumed_counts == [
        (name, *(n // 2 * 3 for n in counts)) for name, *counts in ingest_counts
    ]


def test_maintain_versions_is_resumable_and_idempotent_in_non_utc_session(
    spark, settings, tmp_path
):
    settings({"spark.sql.session.timeZone": "Pacific/Auckland"})
    sunday = datetime(2025, 8, 31, 23, 59, tzinfo=UTC)
    timestamps = [
        None,
        *(sunday + timedelta(weeks=n // 2, minutes=n % 2) for n in range(10)),
    ]
    raw_rows = [
        make_raw_row(n, f"s{n % 7}", sent_at=sent_at)
        for n, sent_at in enumerate(timestamps)
    ]
    data_dir = write_tables(
        tmp_path, {**build_store_tables([{}, {}]), "raw_titles": raw_rows}
    )
    output = Versions(spark, str(tmp_path / "out"))
    expected = run_reference_query(data_dir, "maintain_versions")

    with stopping_at("changes", n_skipped=3):
        maintain_versions(spark, data_dir, output.path)
    for _ in range(2):
        assert_same_rows(
            sorted_tuples(maintain_versions(spark, data_dir, output.path)), expected
        )
    assert [state for _, _, state, *_ in sorted(expected)] == [
        "expired",
        "held",
        *["expired"] * 4,
        "kept",
        "kept",
    ]
    assert count_data_files(tmp_path / "out" / "log") == 1
    assert (
        not output.child("report")
        .committed()[1]
        .read("storage")
        .filter("bytes_after < bytes_before")
        .isEmpty()
    )

    def list_versions_on_disk() -> list[int]:
        return sorted(
            int(folder.name[:10]) for folder in (tmp_path / "out" / "titles").glob("0*")
        )

    # Reading version 1 requires the snapshot in version 0, so version 0 is retained for as long as version 1.
    assert list_versions_on_disk() == [0, 1, 6, 7]
    retention.expire(output.child("titles"))
    assert list_versions_on_disk() == [6, 7]
    latest_df = feeds.TitleUpsertSink(output.child("titles")).read()
    assert_same_rows(
        sorted_tuples(latest_df), run_reference_query(data_dir, "stream_upsert_titles")
    )
