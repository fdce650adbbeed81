import os
import shutil
import time
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from reelshelf.catalog import INGEST_SCHEMA, LONG, TEXT, TITLE_SCHEMA, schema
from reelshelf.session import create_isolated_session
from reelshelf.sources.tables import TableFolder
from reelshelf.sources.versions import Versions
from reelshelf.streaming import feeds, jobs, sinks
from reelshelf.streaming.replay import replay_as_stream
from reelshelf.streaming.sinks import MergedTable
from tests.catalogs import create_df, make_raw_row, build_store, sorted_tuples
from tests.comparing import assert_same_rows, run_reference_query

JOBS = [
    jobs.stream_csv_ingest,
    jobs.stream_clean_catalog,
    jobs.stream_upsert_titles,
    jobs.stream_title_history,
    jobs.stream_daily_quality,
    jobs.stream_genre_additions,
    jobs.stream_search_requests,
]
TABLES = [
    "csv_records",
    "raw_titles",
    "raw_titles",
    "raw_titles",
    "raw_titles",
    "titles",
    "saved_requests",
]


@pytest.mark.parametrize(("job", "table"), list(zip(JOBS, TABLES)))
def test_resumed_job_processes_only_new_files(spark, awkward_dir, tmp_path, job, table):
    data_dir = shutil.copytree(
        awkward_dir,
        tmp_path / "data",
        ignore=shutil.ignore_patterns(f"{table}.parquet"),
    )
    rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
    source_dir = data_dir / f"{table}.parquet"
    source_dir.mkdir()
    for file_index in range(3):
        pq.write_table(
            rows.take(list(range(file_index, len(rows), 3))),
            source_dir / f"{file_index}.parquet",
        )
        # Backdate each file's mtime to a month before the previous file's, simulating a restored archive.
        os.utime(
            source_dir / f"{file_index}.parquet",
            (0, time.time() - file_index * 30 * 86_400),
        )
        result = job(spark, str(data_dir), str(tmp_path / "out"))
        assert_same_rows(
            sorted_tuples(result), run_reference_query(str(data_dir), job.__name__)
        )


def test_stream_rejects_replaced_source(spark, awkward_dir, tmp_path):
    data_dir = shutil.copytree(awkward_dir, tmp_path / "data")
    jobs.stream_csv_ingest(spark, str(data_dir), str(tmp_path / "out"), batches=1)
    pq.write_table(
        pq.read_table(data_dir / "csv_records.parquet")[:3],
        data_dir / "csv_records.parquet",
    )
    for source_dir in (str(data_dir), awkward_dir):
        with pytest.raises(RuntimeError, match="did not begin with the file"):
            jobs.stream_csv_ingest(spark, source_dir, str(tmp_path / "out"))


def test_micro_batches_respect_byte_limit(spark, tmp_path):
    folder = TableFolder(spark, str(tmp_path))
    target = Versions(spark, str(tmp_path / "out"))
    df = folder.write("numbers", spark.range(4, numPartitions=4))
    stream = replay_as_stream(
        folder,
        "numbers",
        df.schema,
        target.child("_input"),
        batches=1,
        batch_bytes=1_200,
    )
    sinks.start(
        stream, target, lambda batch_df, version: version.write("numbers", batch_df)
    ).awaitTermination()
    assert [
        version.read("numbers").count() for version in target.committed().values()
    ] == [2, 2]


def test_isolated_session_inherits_config_without_modifying_parent(spark, settings):
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    config_keys = ("spark.sql.session.timeZone", "spark.sql.shuffle.partitions")
    sessions = create_isolated_session(spark, {config_keys[1]: 2}), spark
    assert [list(map(session.conf.get, config_keys)) for session in sessions] == [
        ["Asia/Tokyo", "2"],
        ["Asia/Tokyo", "8"],
    ]


def test_csv_ingest_appends_typed_and_rejected_rows(spark, awkward_dir, tmp_path):
    jobs.stream_csv_ingest(spark, awkward_dir, str(tmp_path), batches=2)
    sink = feeds.CsvIngestSink(Versions(spark, str(tmp_path)))
    assert sorted_tuples(sink.accepted()) == sorted(
        run_reference_query(awkward_dir, "read_catalog_csv")
    )
    reasons = [reason for (reason,) in sorted_tuples(sink.rejected(), "reason")]
    assert (
        reasons
        == ["bad_release_year"] * 2 + ["broken_quoting"] + ["too_many_fields"] * 2
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to a source directory and returns a streaming DataFrame over it."""

    def append_rows(*rows: dict):
        create_df(spark, INGEST_SCHEMA, list(rows)).write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
        return spark.readStream.schema(INGEST_SCHEMA).parquet(str(tmp_path / "inbox"))

    return append_rows


def test_deduplication_keeps_lowest_row_number_regardless_of_arrival_order(
    spark, tmp_path, deliver
):
    sink = feeds.CleanCatalogSink(Versions(spark, str(tmp_path / "out")))
    sink.start(
        deliver(
            make_raw_row(10, "a"),
            make_raw_row(11, "b", type="?"),
            make_raw_row(12, "c", type="?"),
        )
    ).awaitTermination()
    assert sorted_tuples(sink.read(), "title") == [("Title 10",)]
    sink.start(
        deliver(
            make_raw_row(1, " a", type="?"), make_raw_row(2, "b"), make_raw_row(30, "c")
        )
    ).awaitTermination()
    assert sorted_tuples(sink.read(), "title") == [("Title 2",)]
    assert sorted_tuples(sink.quarantined(), "row_no", "reasons") == [
        (1, ["type_invalid"]),
        (12, ["type_invalid"]),
    ]


def test_upsert_does_not_apply_stale_or_invalid_records(spark, tmp_path, deliver):
    early, late = (datetime(2025, 9, day, tzinfo=UTC) for day in (1, 20))
    existing_df = build_store(spark, [{}, {}, {}]).titles
    sink = feeds.TitleUpsertSink(Versions(spark, str(tmp_path / "out")))
    sink.start(
        existing_df, deliver(make_raw_row(1, "s1", sent_at=late), make_raw_row(2, "s2"))
    ).awaitTermination()
    second_batch = (
        make_raw_row(3, "s1", sent_at=early),
        make_raw_row(4, "s2"),
        make_raw_row(5, "s3", sent_at=late, release_year=None),
    )
    sink.start(existing_df, deliver(*second_batch)).awaitTermination()
    assert sorted_tuples(sink.read(), "show_id", "source_row_no") == [
        ("s1", 1),
        ("s2", 4),
        ("s3", None),
    ]
    assert sorted_tuples(
        sink.target.current().read("rejected"), "source_row_no", "reasons"
    ) == [(5, ["release_year_missing"])]


def test_stream_rejects_target_with_versions_but_no_checkpoint(
    spark, tmp_path, deliver
):
    target = Versions(spark, str(tmp_path / "out"))
    target.publish({"other": spark.range(1)})
    with pytest.raises(RuntimeError, match="_checkpoint is missing"):
        feeds.CleanCatalogSink(target).start(deliver(make_raw_row(1, "a")))


def test_query_with_trigger_interval_keeps_running(spark, tmp_path, deliver):
    sink = feeds.CleanCatalogSink(Versions(spark, str(tmp_path / "out")))
    query = sink.start(deliver(make_raw_row(1, "a")), interval="100 milliseconds")
    try:
        query.processAllAvailable()
        deliver(make_raw_row(2, "b"))
        query.processAllAvailable()
        assert sorted_tuples(sink.read(), "show_id") == [("a",), ("b",)]
    finally:
        query.stop()


def test_merged_table_reads_are_consistent_across_snapshots(spark, tmp_path):
    versions = Versions(spark, str(tmp_path))
    table = MergedTable(versions, schema(show_id=TEXT, n=LONG), "n", snapshot_every=2)
    expected = {}
    for batch in (
        [("a", 1), ("a", 5), (None, 1)],
        [("b", 2)],
        [("a", 3), (None, 4)],
        [],
        [("b", 9), ("c", 0)],
    ):
        with versions.new() as version:
            table.merge(create_df(spark, table.schema, batch), version)
        for key, n in batch:
            expected[key] = max(n, expected.get(key, n))
        assert_same_rows(sorted_tuples(table.read()), list(expected.items()))
    assert [
        number
        for number, version in versions.committed().items()
        if version.has("snapshot")
    ] == [2, 4]


def test_multi_file_table_is_streamed_without_staging(spark, small_dir, tmp_path):
    source = TableFolder(spark, small_dir)
    copy = TableFolder(spark, str(tmp_path / "data"))
    tables = {name: source.read(name) for name in ("genres", "title_genres")}
    copy.write_all(
        {**tables, "titles": source.read("titles", TITLE_SCHEMA).repartition(6)}
    )
    counts_df = jobs.stream_genre_additions(
        spark, copy.path, str(tmp_path / "out"), batches=2
    )
    assert_same_rows(
        sorted_tuples(counts_df),
        run_reference_query(small_dir, "stream_genre_additions"),
    )
    assert not list((tmp_path / "out" / "_input").rglob("*.parquet"))
    assert list(Versions(spark, str(tmp_path / "out")).committed()) == [1, 2]


def test_daily_quality_uses_utc_days_regardless_of_session_time_zone(
    spark, settings, awkward_dir
):
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    daily_df = jobs.stream_daily_quality(spark, awkward_dir, batches=1)
    assert_same_rows(
        sorted_tuples(daily_df),
        run_reference_query(awkward_dir, "stream_daily_quality"),
    )
