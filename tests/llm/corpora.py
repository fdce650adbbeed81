"""Small test corpora and helpers. All texts are synthetic, including the malformed ones."""

import random
import re
from collections.abc import Callable, Sequence
from itertools import combinations
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.catalogs import create_df

DOCS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO\tthree",
    "ÉCOLE école İstanbul Straße",
    "星港 の 夜 🎬 no break\x1c\x85 here",
    "nul\0byte nul\0\0byte it's 12'' <|endoftext|>",
    "a a a a a a a a a a a a",
    "same line\nsame line\r\n\n\nsame line\n#*$%&|<>",
    "x" * 5_000,
]


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate ``n_words`` words of random letters. Duplicate words are very unlikely."""
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(4, 11)))
        for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with ``n_edits`` of its words replaced by random ones."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def words_of(text: str | None) -> list[bytes]:
    """Split the text on ASCII whitespace, lowercasing ASCII letters only."""
    return (text or "").encode().lower().split()


def build_shingles(words: Sequence, width: int) -> set[tuple]:
    return {
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    }


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b) if a or b else 0


def find_connected_components(
    n: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Label each node in ``range(n)`` with the smallest node in its component, by brute force over all pairs."""
    labels = list(range(n))
    for a, b in combinations(range(n), 2):
        if labels[a] != labels[b] and has_edge(a, b):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def documents(spark: SparkSession, rows: Sequence) -> DataFrame:
    """Create a multi-partition DataFrame from ``(id, text)`` pairs or plain texts, which get their index as id."""
    pairs = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)]
    return create_df(spark, DOCS_SCHEMA, pairs).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add ``names``, operator-internal names and hard-to-quote names as columns, each holding its own name."""
    internal_names = "variant key node place digest size count leader _0 _1".split()
    return df.select(
        "*",
        *(lit(name).alias(name) for name in [*names, *internal_names, "a.b", "c`d e"]),
    )


def assert_columns_preserved(
    result: DataFrame, input_df: DataFrame, *replaced: str
) -> None:
    """Assert that each ``with_conflicting_columns`` column, except ``replaced``, appears once and is unchanged."""
    assert len(set(result.columns)) == len(result.columns)
    added = {
        name for name, value in input_df.first().asDict().items() if value == name
    } - set(replaced)
    assert all(row[name] == name for row in result.collect() for name in added)


def write_tables(folder: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def has_words(text: str | None) -> bool:
    return bool(re.search(r"[0-9A-Za-z\x80-\U0010FFFF]", text or ""))
