"""Read and write web archives (WARC 1.1). The reader streams payloads in chunks, and the writer deduplicates them.

The reader buffers at most one chunk of a record, so a payload of any size becomes rows of bounded size. Each row
carries the payload's cumulative size and SHA-1, so a record's last row describes the whole payload.
"""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import count
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from reelshelf.functions.formulas import aliased_columns
from reelshelf.llm import storage
from reelshelf.llm.arrays import Batches
from reelshelf.llm.frames import join_lookup_table
from reelshelf.sources.workspace import materialize, scratch

CHUNK_BYTES = 64 << 10
MIN_REVISIT_BYTES = 1000

# A header or line larger than this is treated as file corruption.
_MAX_HEADER_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_CHUNK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "record_no": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "chunk": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)

# From the spec: the revisit profile for duplicate payloads, and the characters allowed unescaped in a URI.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="


def _read_header_block(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, limited to ``max_bytes`` bytes."""
    lines = []
    while max_bytes and (line := stream.readline(max_bytes)):
        lines.append(line)
        max_bytes -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _read_headers(stream: BinaryIO) -> dict[str, str] | None:
    """Return the next record's headers by lowercase name, or None at EOF. Repeated headers are comma-joined."""
    while (version := stream.readline(_MAX_HEADER_BYTES)) in (b"\r\n", b"\n"):
        pass
    if not version:
        return None
    header_text = (
        _read_header_block(stream, _MAX_HEADER_BYTES)
        .decode(errors="replace")
        .replace("\r\n", "\n")
    )
    headers: dict[str, str] = {}
    for line in filter(
        None, header_text.replace("\n ", " ").replace("\n\t", " ").split("\n")
    ):
        name, _, value = line.partition(":")
        name = name.lower()
        headers[name] = (
            f"{headers[name]}, {value.strip()}" if name in headers else value.strip()
        )
    if not (
        version.startswith(b"WARC/")
        and header_text.endswith("\n\n")
        and headers.get("content-length", "").isdecimal()
    ):
        raise ValueError("no record begins here")
    return headers


def read_chunks(stream: BinaryIO, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """Yield the ``read_archives`` rows for one uncompressed archive, without the ``path`` column."""
    for record_no, headers in enumerate(iter(partial(_read_headers, stream), None)):
        remaining_bytes = int(headers["content-length"])
        http_head = None
        if headers.get("content-type", "").lower().startswith("application/http"):
            http_head = _read_header_block(
                stream, min(remaining_bytes, _MAX_HEADER_BYTES)
            )
            remaining_bytes -= len(http_head)
            if remaining_bytes and len(http_head) == _MAX_HEADER_BYTES:
                raise ValueError(f"the HTTP head of record {record_no} does not end")
        digest = hashlib.sha1()
        payload_size = remaining_bytes
        for chunk_no in count():
            chunk = stream.read(min(remaining_bytes, chunk_bytes))
            if len(chunk) < min(remaining_bytes, chunk_bytes):
                raise ValueError(f"record {record_no} is cut short")
            digest.update(chunk)
            remaining_bytes -= len(chunk)
            yield {
                "record_no": record_no,
                "record_id": headers.get("warc-record-id"),
                "record_type": headers.get("warc-type"),
                "headers": headers,
                "http_head": http_head,
                "chunk_no": chunk_no,
                "is_last": not remaining_bytes,
                "chunk": chunk,
                "payload_bytes": payload_size - remaining_bytes,
                "payload_digest": digest.hexdigest(),
            }
            if not remaining_bytes:
                break


def _read_archive_file(path: str, chunk_bytes: int) -> Iterator[dict]:
    with storage.open_file(path) as file:
        stream = io.BufferedReader(file, 1 << 20)
        if stream.peek(2).startswith(b"\x1f\x8b"):
            stream = io.BufferedReader(
                pa.CompressedInputStream(pa.PythonFile(stream, "r"), "gzip"), 1 << 20
            )
        try:
            for row in read_chunks(stream, chunk_bytes):
                yield {"path": path, **row}
        except (OSError, ValueError) as error:
            raise ValueError(
                f"{path} cannot be read as a web archive: {error}"
            ) from error


def read_archives(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the plain or gzipped archives at ``path``, returning one row per payload ``chunk``.

    Rows are keyed by ``record_id, chunk_no``, or by ``path, record_no, chunk_no`` if record IDs are not unique.
    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) are cumulative, and cover the whole payload when ``is_last``
    is true. An empty payload yields one empty chunk. The payload of an HTTP message is its raw body, following
    ``http_head``. A corrupt archive raises an error that includes its path.
    """

    def read_partition(batches: Batches) -> Batches:
        rows, n_bytes = [], 0
        for file_path in (
            file_path for batch in batches for file_path in batch["path"].to_pylist()
        ):
            for row in _read_archive_file(file_path, chunk_bytes):
                rows.append(row)
                n_bytes += len(row["chunk"]) + 1024
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)

    return (
        storage.list_files(spark, path)
        .select("path")
        .mapInArrow(read_partition, from_arrow_schema(_CHUNK_SCHEMA))
    )


def resolve_revisits(chunks: DataFrame) -> DataFrame:
    """Return ``page_id, payload_bytes, payload_digest, record_type, refers_to, record_id, url`` for each record.

    A revisit takes its size and digest from the response it references, and ``refers_to`` is that response's
    ``page_id``. All three are null if the response is not in ``chunks``. ``page_id`` comes from the ``Page-ID``
    header added by ``write_archives``.
    """
    header_cols = aliased_columns(
        page_id="try_cast(headers['page-id'] AS long)",
        url="headers['warc-target-uri']",
        original="if(record_type = 'revisit', headers['warc-refers-to'], NULL)",
    )
    last_chunks_df = chunks.where("is_last")
    records_df = materialize(
        last_chunks_df.select(
            *header_cols, "record_id", "record_type", "payload_bytes", "payload_digest"
        )
    )
    revisits_df = records_df.where("record_type = 'revisit'")
    payload_expr = "min(struct(payload_bytes, payload_digest, page_id AS refers_to))"
    revisit_counts_df = revisits_df.groupBy("original").agg(
        *aliased_columns(size="count(*)")
    )
    responses_df = records_df.where("record_type = 'response'").withColumn(
        "original", col("record_id")
    )
    originals_df = materialize(
        responses_df.join(revisit_counts_df, "original")
        .groupBy("original", "size")
        .agg(*aliased_columns(first=payload_expr))
    )
    non_revisits_df = records_df.where("NOT record_type <=> 'revisit'").withColumn(
        "refers_to", lit(None)
    )
    resolved_df = join_lookup_table(
        revisits_df.drop("payload_bytes", "payload_digest"), originals_df, "original"
    ).select("*", "first.*")
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
        "url",
    ]
    return resolved_df.select(columns).union(non_revisits_df.select(columns))


def _encode_record(warc_date: str, page: dict) -> Iterator[bytes]:
    """Encode a record as a separate gzip member, so that readers can start at any record."""
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n"
    is_revisit = page["original"] is not None
    payload = memoryview(page["payload"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}",
        "WARC-Refers-To": page["original"],
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_head) + len(payload),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    compressor = zlib.compressobj(1, wbits=31)
    yield compressor.compress(f"WARC/1.1\r\n{header_text}\r\n{http_head}".encode())
    for start in range(0, len(payload), CHUNK_BYTES):
        yield compressor.compress(payload[start : start + CHUNK_BYTES])
    yield compressor.compress(b"\r\n\r\n") + compressor.flush()


def _record_id_expr(page_col: str) -> str:
    """Return a SQL expression for a name-based UUID derived from a page and its digest."""
    hash_expr = f"sha1(to_json(struct({page_col} AS page, digest)))"
    return f"regexp_replace({hash_expr}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.{{12}}).*', '<urn:uuid:$1-$2-5$3-8$4-$5>')"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = storage.FILE_BYTES,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id, url, html``) to a new directory and return ``file, ids``.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the highest ID is stored as a response, and the others become revisits of it.
    Null IDs sort lowest, and rows tied for the highest ID are all responses. A null URL becomes ``about:blank``.
    Duplicate rows are all written and share one record ID. Other columns are ignored.
    """
    payloads_df = pages.select(
        *aliased_columns(
            page="struct(bigint(page_id) AS id, url)",
            payload="binary(coalesce(html, ''))",
        )
    )
    payloads_df = payloads_df.select(
        "*", *aliased_columns(digest="sha1(payload)", n_bytes="octet_length(payload)")
    )
    warc_date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def encode(batch: pa.RecordBatch) -> Iterator[tuple[int | None, Iterator[bytes]]]:
        return (
            (page["page_id"], _encode_record(warc_date, page))
            for page in batch.to_pylist()
        )

    with scratch(pages.sparkSession) as materialize_temp:
        duplicates_df = (
            payloads_df.groupBy("digest")
            .agg(*aliased_columns(stored="max(page)", size="count(*)"))
            .where("size > 1")
        )
        originals_df = materialize_temp(
            duplicates_df.select(
                "digest",
                "size",
                *aliased_columns(
                    stored_id="stored.id", original=_record_id_expr("stored")
                ),
            )
        )
        is_revisit_expr = f"n_bytes >= {min_revisit_bytes} AND original IS NOT NULL AND NOT page.id <=> stored_id"
        record_cols = aliased_columns(
            page_id="page.id",
            url="binary(page.url)",
            size="n_bytes",
            record_id=_record_id_expr("page"),
            original=f"if({is_revisit_expr}, original, NULL)",
            payload=f"if({is_revisit_expr}, X'', payload)",
        )
        records_df = join_lookup_table(payloads_df, originals_df, "digest").select(
            "digest", *record_cols
        )
        return storage.write_files(
            records_df, encode, output_dir, ".warc.gz", file_bytes
        )
