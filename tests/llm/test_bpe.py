"""Tests for byte-level BPE encoding. The garbled texts are synthetic."""

import os
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from reelshelf.llm import bpe, jobs
from tests.catalogs import create_df, sorted_tuples
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, documents


def load_encoders(rank_file: str) -> tuple[bpe.ByteBpe, tiktoken.Encoding]:
    ranks = bpe.read_ranks(str(Path(os.environ["TOKENIZER_DIR"], rank_file)))
    reference_encoder = tiktoken.Encoding(
        rank_file, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return bpe.ByteBpe(ranks), reference_encoder


@pytest.fixture(scope="module")
def encoders():
    return load_encoders(bpe.RANK_FILE)


def assert_encodings_match(encoders, texts: list) -> None:
    encoder, reference_encoder = encoders
    ids = encoder.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        reference_encoder.encode_ordinary(text or "") for text in texts
    ]
    assert encoder.decode(ids).to_pylist() == [(text or "").encode() for text in texts]


@pytest.mark.parametrize("rank_file", [bpe.RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_concatenated_tokens_and_long_runs_match_tiktoken(rank_file):
    encoders = load_encoders(rank_file)
    rng = random.Random(1)
    tokens = [
        token.decode(errors="ignore").strip()
        for token in encoders[1].token_byte_values()
    ]
    concatenated = [
        " ".join("".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in range(50))
        for _ in range(600)
    ]
    runs = [
        fragment * n
        for fragment in ("a", "ab", "the", " ", "\n", "=", "0", "é", "\0")
        for n in (*range(1, 20), 3_001)
    ]
    assert_encodings_match(encoders, [*concatenated, *runs, *EDGE_CASE_TEXTS])


@hypothesis_settings(max_examples=80, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(st.characters(exclude_categories=["Cs", "Cn"]))
        | st.text("a'st 1\n\t."),
        min_size=1,
    )
)
def test_arbitrary_text_matches_tiktoken(encoders, texts):
    assert_encodings_match(encoders, texts)


def test_merges_match_hand_computed_example():
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"ab": 257,
        b"aa": 258,
        b"aabc": 260,
    }
    ids = bpe.ByteBpe(ranks, r"\S+").encode(pa.array(["abc aaaaa aabcab"]))
    assert ids.to_pylist() == [[97, 256, 258, 258, 97, 260, 257]]
    with pytest.raises(ValueError, match="no token for the byte 0"):
        bpe.ByteBpe({b"a": 0})


def test_round_trip_preserves_edge_case_rows_and_columns(spark, encoders):
    rows = [
        *EDGE_CASE_TEXTS,
        (None, "a"),
        (None, "a"),
        corpora.random_text(random.Random(2), 100_000),
    ]
    docs = corpora.with_conflicting_columns(
        documents(spark, rows), "token_ids", "decoded"
    )
    result = bpe.decode(bpe.encode(docs, encoders[0]), encoders[0])
    corpora.assert_columns_preserved(result, docs, "token_ids", "decoded")
    assert result.filter("string(decoded) = coalesce(text, '')").count() == len(rows)
    assert bpe.encode(docs.limit(0), encoders[0]).isEmpty()


def test_unknown_ids_decode_to_null(spark, encoders):
    ids_df = create_df(
        spark,
        "n int, token_ids array<int>",
        list(enumerate([[64], [64, 50256], [-1], [None], None, []])),
    )
    decoded = sorted_tuples(bpe.decode(ids_df, encoders[0]), "n", "decoded")
    assert [row[1] for row in decoded] == [b"a", None, None, None, b"", b""]


def test_sample_document_digests_match_tiktoken(spark, small_dir, encoders):
    expected = []
    for doc_id, text in sorted_tuples(
        jobs.read_text_table(spark, small_dir, "documents", "doc_id", "text")
    ):
        ids = encoders[1].encode_ordinary(text)
        expected.append(
            (
                doc_id,
                len(ids),
                *(
                    sha256(x.encode()).hexdigest()
                    for x in (" ".join(map(str, ids)), text)
                ),
            )
        )
    assert sorted_tuples(jobs.token_digests(spark, small_dir)) == expected
