import hashlib
import json
import os
import random
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelshelf.llm import jobs
from reelshelf.llm.backtracking_bpe import (
    TOKENIZER_FILE,
    BacktrackingBpe,
    MergeTree,
    decode,
    encode,
)
from reelshelf.llm.pretokenizer import split_words
from tests.catalogs import create_df, sorted_tuples
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text

TEXT_FRAGMENTS = [
    *"'' \n\t\r\xa0\x85\x1c　stmdrevlS1²é星🎬!.\0",
    "'ll",
    "'re",
    "<|endoftext|>",
    "<|end",
    " the",
]


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def vocabulary() -> BacktrackingBpe:
    return BacktrackingBpe.read()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path())


def encode_with_library(library: Tokenizer, texts: list[str | None]) -> list[list[int]]:
    return [library.encode(text or "", add_special_tokens=False).ids for text in texts]


def reference_bpe_merge(word: bytes, merges: list[tuple[bytes, bytes]]) -> list[bytes]:
    parts = [bytes([byte]) for byte in word]
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(pairwise(parts))
        if pair in merges
    ]:
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


def random_merges(
    rng: random.Random,
) -> tuple[dict[bytes, int], list[tuple[bytes, bytes]]]:
    """Generate token ids and random merges over a two-letter alphabet. Many merges overlap or are unreachable."""
    ids = {bytes([byte]): byte for byte in range(256)}
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(tokens, [len(token) ** -2 for token in tokens], k=2)
        if left + right not in ids:
            ids[left + right] = len(ids)
            tokens.append(left + right)
            merges.append((left, right))
    return ids, merges


@pytest.mark.parametrize("seed", range(12))
def test_backtracking_matches_reference_bpe(seed):
    rng = random.Random(seed)
    ids, merges = random_merges(rng)
    encoder = BacktrackingBpe(ids, merges, {})
    tree = MergeTree(ids, merges)
    for word in (
        bytes(rng.choices(b"ab", [1, 1 + seed % 3], k=rng.randrange(40)))
        for _ in range(200)
    ):
        assert encoder.encode_word(word) == [
            ids[token] for token in reference_bpe_merge(word, merges)
        ]
    reachable = [
        token
        for token in ids
        if set(token) <= set(b"ab") and reference_bpe_merge(token, merges) == [token]
    ]
    assert {ids[token] for token in reachable} | set(range(256)) == tree.origins.keys()
    for left, right in product(reachable, repeat=2):
        assert tree.are_compatible(ids[left], ids[right]) == (
            reference_bpe_merge(left + right, merges) == [left, right]
        )


@hypothesis_settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_token_ids_match_tokenizers_library(vocabulary, library, texts):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == encode_with_library(library, texts)
    assert vocabulary.decode(ids).to_pylist() == texts


def test_pretokenizer_matches_library_across_code_points(library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0xE0000, 0xE0200),
        0x10FFFF,
    ]
    text = "".join(f"a{character}1{character}!" for character in map(chr, code_points))
    words, _ = split_words(pa.array([text]), np.array([False]))
    expected = [
        text[start:end]
        for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert words.cast(pa.string()).equals(pa.array(expected))


def test_decode_matches_library_for_arbitrary_ids(vocabulary, library):
    rng = random.Random(1)
    id_lists = [
        rng.choices([*range(90, 256), 300, 50_256, 50_257, 99_999], k=rng.randrange(9))
        for _ in range(3_000)
    ]
    decoded = vocabulary.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        library.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]


@pytest.mark.parametrize(
    "letters", ["a", "ab", "-=", "0123456789", "abcdefghijklmnopqrstuvwxyzé"]
)
def test_long_word_encodes_in_linear_time(library, letters):
    encoder = BacktrackingBpe.read()
    word = "".join(random.Random(2).choices(letters, k=60_001))
    assert encoder.encode_word(word.encode()) == encode_with_library(library, [word])[0]
    cache_info = encoder._compatible.cache_info()
    assert cache_info.hits + cache_info.misses < 3 * len(word)


def test_handles_edge_case_rows_and_preserves_columns(spark, vocabulary, library):
    texts = [*EDGE_CASE_TEXTS, random_text(random.Random(3), 150_000)]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    docs = corpora.with_conflicting_columns(
        documents(spark, rows), "token_ids", "decoded", "ids"
    )
    result = encode(docs, vocabulary, round_trip=True)
    corpora.assert_columns_preserved(result, docs, "token_ids", "decoded")
    expected = [
        (doc_id, ids, text or "")
        for (doc_id, text), ids in zip(
            rows, encode_with_library(library, [row[1] for row in rows])
        )
    ]
    assert sorted(
        sorted_tuples(result, "doc_id", "token_ids", "decoded"), key=str
    ) == sorted(expected, key=str)


def test_handles_invalid_utf8_and_invalid_token_ids(spark, vocabulary):
    invalid_utf8_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert encode(invalid_utf8_df, vocabulary, round_trip=True).first().decoded == "a�b"
    ids_df = create_df(
        spark,
        "n int, token_ids array<int>",
        [(0, None), (1, []), (2, [64, None, -5, 50_256])],
    )
    assert sorted_tuples(decode(ids_df, vocabulary), "n", "decoded") == [
        (0, ""),
        (1, ""),
        (2, "a<|endoftext|>"),
    ]


def test_rejects_unsupported_vocabularies(tmp_path):
    with pytest.raises(ValueError, match="plain byte-level"):
        BacktrackingBpe.read(tokenizer_path("word_bpe_49k.json"))
    tokenizer = json.loads(Path(tokenizer_path()).read_bytes())
    tokenizer["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(tokenizer))
    with pytest.raises(ValueError, match="before it is made"):
        BacktrackingBpe.read(str(tmp_path / "reversed.json"))


def test_empty_table(spark, tmp_path):
    assert jobs.tokenizer_digests(
        spark, corpora.write_tables(tmp_path, documents=documents(spark, []))
    ).isEmpty()


def test_sample_document_digests_match_library(spark, small_dir, library):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    doc_ids, texts = zip(
        *sorted_tuples(
            jobs.read_text_table(spark, small_dir, "documents", "doc_id", "text")
        )
    )
    expected = [
        (
            doc_id,
            len(ids),
            digest(",".join(map(str, ids))),
            digest(library.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in zip(doc_ids, encode_with_library(library, texts))
    ]
    assert sorted_tuples(jobs.tokenizer_digests(spark, small_dir)) == expected
