"""Tests for benchmark decontamination. All benchmark questions and answers are synthetic."""

import random

import pytest

from reelshelf.llm import jobs
from reelshelf.llm.decontamination import drop_contaminated, find_contamination
from reelshelf.llm.definitions import read_sql_query
from reelshelf.sources.tables import TableFolder
from tests.catalogs import create_df, sorted_tuples
from tests.comparing import assert_matches_sql, connect
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, write_tables

ITEMS_SCHEMA = "item_id long, text string"


@pytest.fixture(scope="module")
def tangled(spark) -> tuple:
    """Documents and benchmark items with a tiny vocabulary, so windows overlap, repeat and match multiple items."""
    rng = random.Random(1)

    def repetitive_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "a", "é"]) + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(n_words)
        )

    long_text = random_text(rng, 3_000)
    items = [
        (n % 17, repetitive_text(rng.choice([7, 9, 10, 11, 14]))) for n in range(30)
    ]
    items += [
        (40, None),
        (41, ""),
        (42, "?!"),
        (43, "One"),
        (43, "One"),
        (None, "two three"),
        (44, long_text),
    ]
    docs = [
        *(repetitive_text(rng.randrange(40)) for _ in range(80)),
        *EDGE_CASE_TEXTS,
        (None, "one"),
        (3, "one"),
        (3, "one"),
    ]
    docs += [" ".join(long_text.split()[-25:]), repetitive_text(20_000)]
    return documents(spark, docs), create_df(spark, ITEMS_SCHEMA, items)


def test_hits_match_brute_force_sql(spark, tangled, small_dir, tmp_path):
    for data_dir in (
        write_tables(tmp_path, documents=tangled[0], benchmark=tangled[1]),
        small_dir,
    ):
        assert_matches_sql(
            jobs.benchmark_leaks(spark, data_dir),
            connect(data_dir),
            read_sql_query("benchmark_leaks"),
        )


def test_multiple_automata_match_single_automaton(tangled, at_either_size):
    assert sorted_tuples(
        find_contamination(*tangled, automaton_bytes=8_000)
    ) == sorted_tuples(find_contamination(*tangled))


def test_multiple_automata_do_not_materialize_text_column(tangled, monkeypatch):
    written_columns = []
    original_write = TableFolder.write

    def spy_write(folder, name, df, *args):
        written_columns.extend(df.columns)
        return original_write(folder, name, df, *args)

    monkeypatch.setattr(TableFolder, "write", spy_write)
    docs = corpora.with_conflicting_columns(tangled[0], "spans", "item_ids")
    corpora.assert_columns_preserved(
        find_contamination(docs, tangled[1], automaton_bytes=16_000),
        docs,
        "spans",
        "item_ids",
    )
    assert written_columns and "text" not in written_columns


def test_span_offsets_refer_to_original_text(spark):
    benchmark = create_df(
        spark,
        "item_id string, text string",
        [("q", "Où dort le héron bleu?"), ("q", "Au nid")],
    )
    text = "🎬 Quiz — Où… non: où  DORT,\nle héron -- bleu! Réponse: au nid."
    contaminated_df = find_contamination(
        documents(spark, ["le héron", "bleu au", text]), benchmark, window_words=3
    ).filter("n_hit > 0")
    (row,) = contaminated_df.collect()
    assert [text[span.start : span.end] for span in row.spans] == [
        "où  DORT,\nle héron -- bleu",
        "au nid",
    ]
    assert (row.n_hit, row.item_ids) == (7, ["q"])


def test_preserves_extra_columns(spark):
    docs = corpora.with_conflicting_columns(
        documents(spark, ["the answer", "clean", None]), "spans", "n_hit", "item_id"
    )
    benchmark = corpora.with_conflicting_columns(
        create_df(spark, ITEMS_SCHEMA, [(1, "The answer.")]), "doc_id"
    )
    corpora.assert_columns_preserved(
        find_contamination(docs, benchmark), docs, "spans", "n_hit"
    )
    assert sorted_tuples(drop_contaminated(docs, benchmark)) == sorted_tuples(
        docs.filter("doc_id > 0")
    )


def test_empty_tables(spark):
    assert find_contamination(
        documents(spark, []), create_df(spark, ITEMS_SCHEMA, [(1, "a")])
    ).isEmpty()
    assert sorted_tuples(
        find_contamination(documents(spark, ["a"]), create_df(spark, ITEMS_SCHEMA, []))
    ) == [(0, "a", 1, 0, [], [])]
