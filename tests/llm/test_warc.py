"""Tests for reading and writing WARC files. The pages and corrupt archives defined here are synthetic."""

import gzip
import io
import tracemalloc
from hashlib import sha1

import pytest

from reelshelf.llm import jobs, warc
from reelshelf.llm.definitions import read_sql_query
from tests.catalogs import create_df, sorted_tuples
from tests.comparing import assert_matches_sql, connect
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns, write_tables

PAGES_SCHEMA = "page_id long, url string, html string"


def record(block: bytes, *fields: str, length: int | None = None) -> bytes:
    header = "\r\n".join(
        [
            "WARC/1.0",
            *fields,
            f"Content-Length: {len(block) if length is None else length}",
        ]
    )
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path, at_either_size):
    nested_records = "\r\n\r\n" + record(b"inner", "WARC-Type: response").decode() * 30
    htmls = [
        *EDGE_CASE_TEXTS,
        "é" * 500,
        "a" * 999,
        nested_records,
        "long " * 200_000,
    ] * 2 + ["hot" * 400] * 20
    rows = [
        (n, f"https://example.org/{n} é\r\nWARC-Type: forged", html)
        for n, html in enumerate(htmls)
    ]
    rows += [
        rows[-1],
        rows[-2],
        (None, None, "hot" * 400),
        (None, None, "b" * 1000),
        (None, "u", "b" * 1000),
    ]
    data_dir = write_tables(
        tmp_path,
        pages=with_conflicting_columns(
            create_df(spark, PAGES_SCHEMA, rows), "payload", "original"
        ),
    )
    result = jobs.archive_pages(spark, data_dir, str(tmp_path / "out"))
    assert_matches_sql(result, connect(data_dir), read_sql_query("archive_pages"))
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes())
        for file in tmp_path.glob("out/*/archives/*.warc.gz")
    )
    assert (
        archive_bytes.count(b"hot" * 400) == 2
        and b"\nWARC-Type: forged" not in archive_bytes
    )


def test_unterminated_http_header_is_not_parsed_as_payload():
    unterminated_record = record(
        b"HTTP/1.1 200 OK\r\n" + b"Server: x\r\n" * 100_000,
        "Content-Type: application/http",
    )
    with pytest.raises(ValueError, match="does not end"):
        next(warc.read_chunks(io.BytesIO(unterminated_record)))


def test_job_matches_reference_sql_on_sample_and_empty_input(
    spark, small_dir, tmp_path
):
    for data_dir in (
        small_dir,
        write_tables(tmp_path, pages=create_df(spark, PAGES_SCHEMA, [])),
    ):
        assert_matches_sql(
            jobs.archive_pages(spark, data_dir),
            connect(data_dir),
            read_sql_query("archive_pages"),
        )


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_chunks_include_cumulative_payload_digest(spark, tmp_path, pack):
    payload = bytes(range(250))
    http_header = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"
    records = [
        record(b"", "warc-type: warcinfo", "Note: one", "Note: two", "  and on"),
        record(
            http_header + payload,
            "WARC-Type: response",
            "WARC-Record-ID: <urn:a>",
            "Content-Type: application/http",
        ),
        record(payload[:200], "WARC-Type: resource"),
        record(b"", "WARC-Type: revisit", "WARC-Refers-To: <urn:elsewhere>"),
    ]
    (tmp_path / "crawl.warc").write_bytes(b"".join(map(pack, records)))
    chunks_df = warc.read_archives(spark, str(tmp_path), chunk_bytes=100)
    rows = sorted(chunks_df.collect(), key=lambda row: (row.record_no, row.chunk_no))
    assert [
        (row.record_no, row.chunk_no, row.payload_bytes, row.is_last) for row in rows
    ] == [
        (0, 0, 0, True),
        *[(1, 0, 100, False), (1, 1, 200, False), (1, 2, 250, True)],
        *[(2, 0, 100, False), (2, 1, 200, True)],
        (3, 0, 0, True),
    ]
    assert all(
        row.payload_digest == sha1(payload[: row.payload_bytes]).hexdigest()
        for row in rows
    )
    assert b"".join(row.chunk for row in rows if row.record_id == "<urn:a>") == payload
    assert (rows[0].headers["note"].split(), rows[1].http_head) == (
        "one, two and on".split(),
        http_header,
    )
    assert sorted_tuples(
        warc.resolve_revisits(chunks_df), "record_type", "payload_bytes"
    ) == [("resource", 200), ("response", 250), ("revisit", None), ("warcinfo", 0)]


def test_large_record_is_streamed_with_bounded_memory():
    archive = gzip.GzipFile(
        fileobj=io.BytesIO(gzip.compress(record(bytes(40 << 20)), 1))
    )
    tracemalloc.start()
    sizes = [row["payload_bytes"] for row in warc.read_chunks(archive)]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sizes[-1] == 40 << 20 and peak_bytes < 2 << 20


@pytest.mark.parametrize(
    "content",
    [b"<html>", record(b"x", length=99), record(b"x", length=-1), b"WARC/1.1\r\nA:"],
)
def test_malformed_archive_raises_value_error(content):
    with pytest.raises(ValueError):
        list(warc.read_chunks(io.BytesIO(content)))


def test_corrupt_archive_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(record(bytes(range(256))))[:-40]
    )
    with pytest.raises(Exception, match="cut.warc.gz cannot be read"):
        warc.read_archives(spark, str(tmp_path)).collect()
