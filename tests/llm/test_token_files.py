import random

import numpy as np
import pytest
from pyspark.sql.functions import substring_index

from reelshelf.llm.token_files import scan_token_files, write_token_files
from tests.catalogs import create_df, sorted_tuples
from tests.llm.corpora import with_conflicting_columns

END = 7
TOKENS_SCHEMA = "doc_id long, token_ids array<int>"


def with_file_name(df):
    return df.select(substring_index("path", "/", -1).alias("file"), *df.columns[1:])


def reference_spans(file_name: str, tokens: list[int]) -> list[tuple]:
    spans, start = [], 0
    for pos, token in enumerate(tokens):
        if token == END:
            spans.append((file_name, len(spans), start, pos - start, True))
            start = pos + 1
    return spans + [(file_name, len(spans), start, len(tokens) - start, False)] * (
        start < len(tokens)
    )


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 16), (">u4", 7), ("<i4", 10**6)]
)
def test_document_spans_are_independent_of_block_size(
    spark, tmp_path, dtype, block_tokens
):
    rng = random.Random(2)
    tokens_by_file = {
        "mixed": rng.choices([END, END << 8, 0, 300], k=200),
        "long": [1] * 150 + [END, END] + [2] * 40,
        "ends": [END] * 32,
        "open": [5] * 33,
        "empty": [],
    }
    for name, tokens in tokens_by_file.items():
        np.array(tokens, dtype).tofile(tmp_path / name)
    spans_df = with_file_name(
        scan_token_files(spark, str(tmp_path), END, dtype, block_tokens)
    )
    assert sorted_tuples(spans_df) == sorted(
        span
        for name, tokens in tokens_by_file.items()
        for span in reference_spans(name, tokens)
    )


def test_write_and_scan_round_trip(spark, tmp_path):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (None, [65535]),
        (2, None),
        (3, []),
        (4, [9] * 100_000),
    ]
    rows += [(n, [8] * n) for n in range(5, 40)]
    out_dir = str(tmp_path / "token files")
    docs = with_conflicting_columns(
        create_df(spark, TOKENS_SCHEMA, rows), "file", "doc_no"
    )
    index_df = write_token_files(docs, out_dir, END, file_bytes=150)
    spans_df = with_file_name(
        scan_token_files(spark, out_dir, END, block_tokens=4096)
    ).join(index_df, ["file", "doc_no"])
    assert sorted(sorted_tuples(spans_df, "doc_id", "n_tokens"), key=str) == sorted(
        ((n, len(t or [])) for n, t in rows), key=str
    )


def test_empty_input_produces_no_files_or_spans(spark, tmp_path):
    assert write_token_files(
        create_df(spark, TOKENS_SCHEMA, []), str(tmp_path / "out"), END
    ).isEmpty()
    assert scan_token_files(spark, str(tmp_path / "out"), END).isEmpty()


@pytest.mark.parametrize("token", [END, 65536, -1, None])
def test_rejects_tokens_that_would_corrupt_document_boundaries(spark, tmp_path, token):
    with pytest.raises(Exception, match="must fit <u2 and differ from the separator"):
        write_token_files(
            create_df(spark, TOKENS_SCHEMA, [(1, [1, token])]),
            str(tmp_path / "out"),
            END,
        )


def test_truncated_file_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(bytes(5))
    with pytest.raises(Exception, match="cut.bin ends within a token"):
        scan_token_files(spark, str(tmp_path), END)
