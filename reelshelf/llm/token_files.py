"""Count tokens per document in flat token ID files, where documents are separator-terminated and have no index.

Files are scanned in parallel blocks, with one vectorised comparison per block. A document may span any number of
blocks, so a prefix scan over each file's blocks gives every block the start offset of its first document and the
number of preceding documents. The prefix scan uses only two values per block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from reelshelf.functions.formulas import aliased_columns
from reelshelf.llm import storage
from reelshelf.llm.arrays import Batches
from reelshelf.llm.frames import compute_sum
from reelshelf.sources.workspace import materialize

BLOCK_TOKENS = 4 << 20
_BLOCKS_PER_TASK = 16


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    separator: int,
    dtype: str = "<u2",
    file_bytes: int = storage.FILE_BYTES,
) -> DataFrame:
    """Write each row's ``token_ids``, followed by a separator, to flat files in a new directory.

    Returns ``file, doc_no, doc_id``, mapping each document to its position in its file. A null array is written as
    an empty document. A token ID that is null, equals the separator or does not fit ``dtype`` raises an error,
    since it would shift every subsequent document.
    """
    separator_bytes = np.array(separator, dtype).tobytes()

    def encode(batch: pa.RecordBatch) -> Iterator[tuple[int | None, list[bytes]]]:
        raw_tokens = batch["token_ids"].flatten().fill_null(separator).to_numpy()
        tokens = raw_tokens.astype(dtype)
        if (tokens != raw_tokens).any() or (tokens == separator).any():
            raise ValueError(
                f"Token ids must fit {dtype} and differ from the separator {separator}."
            )
        documents = np.split(
            tokens, np.cumsum(batch["token_ids"].value_lengths().fill_null(0))[:-1]
        )
        return zip(
            batch["doc_id"].to_pylist(),
            ([document.tobytes(), separator_bytes] for document in documents),
        )

    manifest_df = storage.write_files(
        docs.select("doc_id", "token_ids"), encode, output_dir, ".bin", file_bytes
    )
    return manifest_df.selectExpr("file", "posexplode(ids) AS (doc_no, doc_id)")


def scan_token_files(
    spark: SparkSession,
    path: str,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``path, doc_no, first_token, n_tokens, terminated`` for each document in the files at ``path``.

    Document numbers and offsets are zero-based within a file, and ``n_tokens`` excludes the separator. Consecutive
    separators delimit an empty document. Tokens after a file's last separator form a document with ``terminated``
    set to false. An empty file or directory yields no rows, and a file that ends mid-token raises an error.
    """
    token_bytes = np.dtype(dtype).itemsize

    def find_document_ends(batches: Batches) -> Batches:
        for block in (row for batch in batches for row in batch.to_pylist()):
            if block["length"] % token_bytes:
                raise ValueError(
                    f"{block['path']} ends within a token of {token_bytes} bytes."
                )
            with storage.open_file(block["path"]) as file:
                tokens = np.frombuffer(
                    file.read_at(
                        block_tokens * token_bytes, block["start"] * token_bytes
                    ),
                    dtype,
                )
            ends = block["start"] + np.flatnonzero(tokens == separator)
            if (block["start"] + len(tokens)) * token_bytes == block[
                "length"
            ] and tokens[-1] != separator:
                ends = np.append(ends, block["length"] // token_bytes)
            yield pa.RecordBatch.from_pylist([{**block, "ends": ends}])

    files_df = storage.list_files(spark, path)
    n_blocks = compute_sum(files_df, f"ceil(length / {block_tokens * token_bytes})")
    n_tasks = max(
        min(n_blocks, spark.sparkContext.defaultParallelism),
        n_blocks // _BLOCKS_PER_TASK,
        1,
    )
    blocks_df = files_df.selectExpr(
        "*",
        f"explode(sequence(0L, (length - 1) div {token_bytes}, {block_tokens}L)) AS start",
    )
    schema = "path string, length long, start long, ends array<long>"
    scanned_df = materialize(
        blocks_df.repartition(n_tasks)
        .mapInArrow(find_document_ends, schema)
        .filter("size(ends) > 0")
    )

    preceding_window = (
        Window.partitionBy("path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = scanned_df.select(
        "path",
        "start",
        *aliased_columns(n_ends="size(ends)", last_end="element_at(ends, -1)"),
    ).select(
        "path",
        "start",
        coalesce(F.sum("n_ends").over(preceding_window), lit(0)).alias("n_before"),
        coalesce(F.max("last_end").over(preceding_window), lit(-1)).alias("end_before"),
    )
    ends_df = scanned_df.join(offsets_df, ["path", "start"]).selectExpr(
        "*", "posexplode(ends) AS (n, end)"
    )
    first_token_expr = "if(n = 0, end_before, ends[n - 1]) + 1"
    span_cols = aliased_columns(
        doc_no="n_before + n",
        first_token=first_token_expr,
        n_tokens=f"end - ({first_token_expr})",
    )
    return ends_df.select(
        "path",
        *span_cols,
        *aliased_columns(terminated=f"end < length div {token_bytes}"),
    )
