import random
from collections import defaultdict

import numpy as np
import pytest

from reelshelf.llm import jobs
from reelshelf.llm import passages as passage_search
from reelshelf.llm.arrays import splitmix64
from reelshelf.llm.compact_windows import build_compact_windows, find_overlap_spans
from reelshelf.llm.passages import (
    PassageMatchConfig,
    find_duplicate_passages,
    remove_passages,
)
from tests.catalogs import sorted_tuples
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    jaccard,
    random_text,
    build_shingles,
    words_of,
)


@pytest.mark.parametrize("n_values", [1, 3, 10**9])
def test_each_long_subsequence_is_covered_by_one_window_with_its_min_hash(n_values):
    hashes = splitmix64(np.random.default_rng(0).integers(0, n_values, 130))
    offsets = np.array([0, 0, 4, 60, 130])
    width = 5
    covered = [
        (start, end, hashes[centre])
        for _, low, centre, high in zip(*build_compact_windows(hashes, offsets, width))
        for start in range(low, centre + 1)
        for end in range(max(centre + 1, start + width), high + 1)
    ]
    spans = [
        (a, b)
        for low, high in ((4, 60), (60, 130))
        for a in range(low, high)
        for b in range(a + width, high + 1)
    ]
    assert sorted(covered) == [
        (start, end, hashes[start:end].min()) for start, end in spans
    ]


def test_overlap_spans_require_minimum_interval_count():
    starts = np.array([0, 2, 4, 20, 21])
    ends = np.array([6, 9, 5, 22, 30])
    assert np.transpose(find_overlap_spans(starts, ends, 2)).tolist() == [
        [2, 6],
        [21, 22],
    ]
    assert np.transpose(find_overlap_spans(starts, ends, 3, margin=1)).tolist() == [
        [3, 6]
    ]
    assert not len(find_overlap_spans(starts, ends, 9)[0])


def assert_sound_and_complete(
    texts: dict[int, str], matches: list, config: PassageMatchConfig
) -> dict[int, set]:
    """Assert that each match has its reported similarity to an earlier passage and all exact duplicates are covered."""
    words = {n: words_of(text) for n, text in texts.items()}
    removed = defaultdict(set)
    for p in matches:
        passage_words = words[p.doc_id][p.start : p.end]
        source_words = words[p.source_id][p.source_start : p.source_end]
        assert (p.source_id, p.source_start) < (p.doc_id, p.start) and len(
            passage_words
        ) == p.end - p.start >= config.min_words
        similarity = jaccard(
            build_shingles(passage_words, config.shingle_words),
            build_shingles(source_words, config.shingle_words),
        )
        assert p.similarity == similarity >= config.threshold
        removed[p.doc_id].update(range(p.start, p.end))
    seen = set()
    for n in sorted(words):
        for pos in range(len(words[n]) - config.min_words + 1):
            window_hash = hash(tuple(words[n][pos : pos + config.min_words]))
            assert window_hash not in seen or removed[n].issuperset(
                range(pos, pos + config.min_words)
            )
            seen.add(window_hash)
    return removed


def test_removes_duplicate_passages_and_keeps_first_occurrences(spark, at_either_size):
    rng = random.Random(1)
    hot_text = random_text(rng, 51)
    long_text = random_text(rng, 300)
    short_text = random_text(rng, 49)
    fragmented_words = random_text(rng, 50).split()
    originals = [
        random_text(rng, 80),
        f"{hot_text} {random_text(rng, 30)}",
        long_text,
        short_text,
        f"{random_text(rng, 9)} {short_text}",
        *EDGE_CASE_TEXTS,
    ]
    originals += [
        f"{random_text(rng, 40)} {' '.join(fragmented_words[pos : pos + 14])} {random_text(rng, 9)}"
        for pos in range(0, 40, 4)
    ]
    originals += [" ".join(fragmented_words)]
    duplicates = [
        f"{random_text(rng, n)}\n{hot_text.upper().replace('É', 'é')}  {random_text(rng, 40 - n)}"
        for n in range(1, 30)
    ]
    duplicates += [
        " ".join(fragmented_words),
        replace_random_words(rng, long_text, 5),
        "ha " * 30_000,
        f"{random_text(rng, 30)} " * 9,
    ]
    duplicates[-4:-4] = [f"w{n} " * (51 + n) for n in range(5)]
    texts = dict(enumerate(originals + duplicates))
    docs = documents(spark, list(texts.items()))
    matches_df = find_duplicate_passages(docs)
    removed = assert_sound_and_complete(
        texts, matches_df.collect(), PassageMatchConfig()
    )
    assert {n for n in removed if removed[n]} == set(range(len(originals), len(texts)))
    assert len(removed[len(texts) - 3]) > 280

    deduplicated = {
        row.doc_id: row for row in remove_passages(docs, matches_df).collect()
    }
    for n, text in texts.items():
        assert words_of(deduplicated[n].text) == [
            word for pos, word in enumerate(words_of(text)) if pos not in removed[n]
        ]
        assert deduplicated[n].n_removed_words == len(removed[n]) and (
            removed[n] or deduplicated[n].text == text
        )
    assert (
        deduplicated[len(originals)].source_ids == [1]
        and "\n" in deduplicated[len(originals)].text
    )


def test_finds_all_exact_duplicates_with_small_vocabulary(spark):
    rng = random.Random(2)
    config = PassageMatchConfig(
        min_words=12, shingle_words=3, n_hashes=4, min_agreeing=2
    )
    texts = {
        n: " ".join(rng.choices("abc", [6, 3, 1], k=rng.randrange(90)))
        for n in range(120)
    }
    assert_sound_and_complete(
        texts,
        find_duplicate_passages(
            documents(spark, list(texts.items())), config
        ).collect(),
        config,
    )


def test_finds_passages_with_one_changed_word(spark):
    rng = random.Random(3)
    passages = [random_text(rng, 60).split() for _ in range(100)]
    changed = [[*words[:30], "changed", *words[31:]] for words in passages]
    texts = [
        f"{random_text(rng, 70)} {' '.join(words)} {random_text(rng, 70)}"
        for words in passages + changed
    ]
    matches = set(
        sorted_tuples(
            find_duplicate_passages(documents(spark, texts)),
            "doc_id",
            "source_id",
            "start",
            "end",
        )
    )
    assert matches <= {(100 + n, n, 70, 130) for n in range(100)} and len(matches) >= 95


def changed_at(rng: random.Random, words: list[str], *positions: int) -> list[str]:
    return [
        random_text(rng, 1) if pos in positions else word
        for pos, word in enumerate(words)
    ]


@pytest.mark.parametrize("per_text", [1, 3])
def test_earlier_less_similar_passage_does_not_mask_source(spark, per_text):
    rng, passages = random.Random(5), []
    for _ in range(100):
        oldest = random_text(rng, 60).split()
        source = changed_at(rng, oldest, 20, 40)
        passages += [oldest, source, changed_at(rng, source, 30)]
    shingle_sets = [build_shingles(words, 5) for words in passages]
    duplicate_ids = {
        n
        for n, shingles in enumerate(shingle_sets)
        if any(jaccard(shingles, other) >= 0.8 for other in shingle_sets[:n])
    }
    padded = [f"{random_text(rng, 40)} {' '.join(words)}" for words in passages]
    texts = {
        i // per_text: " ".join(padded[i : i + per_text])
        for i in range(0, len(padded), per_text)
    }

    matches = find_duplicate_passages(documents(spark, list(texts.items()))).collect()
    removed = assert_sound_and_complete(texts, matches, PassageMatchConfig())
    removed_offsets = {100 * per_text * n + pos for n in removed for pos in removed[n]}
    fully_removed_ids = {
        n
        for n in range(len(passages))
        if removed_offsets.issuperset(range(100 * n + 40, 100 * n + 100))
    }
    assert (
        len(fully_removed_ids) >= 98
        and fully_removed_ids <= duplicate_ids
        and len(removed_offsets) == 60 * len(fully_removed_ids)
    )


def test_finds_source_among_many_partial_matches(spark, monkeypatch):
    monkeypatch.setattr("reelshelf.llm.passages._TILE_ROWS", 16, raising=False)
    rng = random.Random(6)
    passages = [random_text(rng, 70).split() for _ in range(8)]
    fragments = [
        fragment for words in passages for fragment in (words[:45], words[25:])
    ] * 80
    word_lists = [
        *fragments,
        *passages,
        *(changed_at(rng, words, 35) for words in passages),
    ]
    texts = [
        f"{random_text(rng, 5)} {' '.join(words)} {random_text(rng, 5)}"
        for words in word_lists
    ]
    matches = sorted_tuples(
        find_duplicate_passages(documents(spark, texts)),
        "doc_id",
        "source_id",
        "start",
        "end",
    )
    assert set(matches) == {
        (len(fragments) + 8 + n, len(fragments) + n, 5, 75) for n in range(8)
    }


def find_similar_word_positions(
    words: list, source_words: list, config: PassageMatchConfig
) -> set[int]:
    """Return positions in ``words`` within a subsequence similar to one in ``source_words``. Shingles must be unique."""
    k = config.shingle_words
    source_index = {
        tuple(source_words[pos : pos + k]): pos
        for pos in range(len(source_words) - k + 1)
    }
    matches = [
        (pos, source_index[shingle])
        for pos in range(len(words))
        if (shingle := tuple(words[pos : pos + k])) in source_index
    ]
    positions, source_positions = np.array(matches, int).reshape(-1, 2).T
    assert (np.diff(source_positions) > 0).all()
    n_shared, n_shingles, n_source_shingles = (
        values - values[:, None] + 1
        for values in (np.arange(len(positions)), positions, source_positions)
    )
    is_similar = (n_shingles >= config.width) & (
        n_shared
        >= config.threshold * (n_shingles + n_source_shingles - n_shared) - 1e-9
    )
    return {
        pos
        for start, end_mask in zip(positions, is_similar)
        if end_mask.any()
        for pos in range(start, positions[end_mask].max() + k)
    }


def filled_in_forms(n: int) -> list[list[str]]:
    """Generate texts from a 120-word template in which every sixth word is one of three options."""
    rng = random.Random(7)
    choices = [random_text(rng, 3 if pos % 6 == 5 else 1).split() for pos in range(120)]
    return [list(map(rng.choice, choices)) for _ in range(n)]


def descendants(n: int) -> list[list[str]]:
    """Generate texts by applying random word substitutions, deletions and insertions to earlier texts."""
    rng = random.Random(8)
    texts = [random_text(rng, 200).split() for _ in range(8)]
    while len(texts) < n:
        texts.append(words := list(rng.choice(texts)))
        for pos in rng.sample(range(len(words) - 12), rng.randint(3, 12)):
            words[pos : pos + 1] = random_text(rng, rng.randrange(3)).split()
    return texts


@pytest.mark.parametrize("made_up", [descendants, filled_in_forms])
def test_high_recall_against_brute_force_with_few_candidates_verified(
    spark, monkeypatch, made_up
):
    word_lists = made_up(200)
    config = PassageMatchConfig()
    candidate_counts = []
    original_with_excerpts = passage_search._with_excerpts

    def with_excerpts_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_with_excerpts(candidates, *args)

    monkeypatch.setattr(passage_search, "_with_excerpts", with_excerpts_spy)
    texts = {n: " ".join(words) for n, words in enumerate(word_lists)}
    removed = assert_sound_and_complete(
        texts,
        find_duplicate_passages(documents(spark, list(texts.items()))).collect(),
        config,
    )
    expected = [
        set().union(
            *(
                find_similar_word_positions(words, source_words, config)
                for source_words in word_lists[:n]
            )
        )
        for n, words in enumerate(word_lists)
    ]
    assert (
        all(removed[n] <= expected[n] for n in texts)
        and sum(map(len, removed.values())) >= 0.9 * sum(map(len, expected)) > 1_000
    )
    assert sum(candidate_counts) < 10 * len(texts)


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    rng = random.Random(4)
    a, b, c = (random_text(rng, 60) for _ in range(3))
    rows = [
        (None, a),
        (5, a),
        (5, a),
        (5, b),
        (6, f"{c} {b}"),
        (6, f"{c} {b}"),
        (None, None),
    ]
    docs = corpora.with_conflicting_columns(
        documents(spark, rows), "source_ids", "n_removed_words", "start"
    )
    result = remove_passages(docs, find_duplicate_passages(docs))
    corpora.assert_columns_preserved(result, docs, "source_ids", "n_removed_words")
    expected = [
        (None, "", [5]),
        (5, a, []),
        (5, a, []),
        (5, b, []),
        (6, c, [5]),
        (6, c, [5]),
        (None, None, []),
    ]
    assert sorted(
        sorted_tuples(result, "doc_id", "text", "source_ids"), key=str
    ) == sorted(expected, key=str)


def test_empty_table(spark, tmp_path):
    data_dir = corpora.write_tables(tmp_path, documents=documents(spark, []))
    assert jobs.without_repeated_passages(spark, data_dir).isEmpty()


def test_matches_are_sound_and_complete_on_sample_documents(spark, small_dir):
    docs = jobs.read_text_table(spark, small_dir, "documents", "doc_id", "text")
    assert assert_sound_and_complete(
        dict(docs.collect()),
        find_duplicate_passages(docs).collect(),
        PassageMatchConfig(),
    )
