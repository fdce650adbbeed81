"""Tests for conversation repair. All chat turns are synthetic."""

import random
from itertools import product

import pytest

from reelshelf.llm import conversations, jobs
from reelshelf.llm.conversations import EditCosts, repair_conversations
from reelshelf.llm.viterbi import Transition, Trellis
from tests.catalogs import create_df, sorted_tuples
from tests.failures import simulate_executor_loss
from tests.llm import corpora
from tests.llm.dialogues import (
    find_min_cost_repair,
    validate_turns,
    random_turns,
    reference_report,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def table(spark, turns_by_id: dict):
    rows = [
        (conv_id, *turn) for conv_id, turns in turns_by_id.items() for turn in turns
    ]
    return create_df(
        spark, TURNS_SCHEMA, random.Random(0).sample(rows, len(rows))
    ).repartition(3)


def reports(result: conversations.RepairResult) -> dict:
    return {conv_id: tuple(metrics) for conv_id, *metrics in result.report().collect()}


@pytest.mark.parametrize("seed", range(40))
def test_trellis_finds_lexicographically_smallest_min_cost_path(seed):
    rng, states = random.Random(seed), range(3)

    def random_transitions() -> list[Transition]:
        return [
            Transition(label, rng.randrange(2), state)
            for state, label in zip(states, rng.sample("abc", 3))
        ]

    steps = [[random_transitions() for _ in states] for _ in range(6)]
    trellis = Trellis(0, margin=1)
    labels = ""
    for transitions in [*steps, [[Transition("", 0, 0)]] * 3]:
        trellis.advance(None, transitions)
        labels += "".join(transition.label for _, _, transition in trellis.resolved())
    paths = (
        [
            transitions[a][b]
            for transitions, a, b in zip(steps, (0, *state_seq), state_seq)
        ]
        for state_seq in product(states, repeat=6)
    )
    assert (
        labels
        == min(
            (
                sum(transition.cost for transition in path),
                "".join(transition.label for transition in path),
            )
            for path in paths
        )[1]
    )
    assert not len(trellis)


def test_tie_between_long_unresolved_paths_is_broken_at_first_divergence():
    trellis = Trellis(0, margin=9)
    trellis.advance("fork", [[Transition("b", 0, 0), Transition("a", 0, 1)]])
    for _ in range(5_000):
        trellis.advance("apart", [[Transition("a", 1, 0)], [Transition("z", 1, 1)]])
    assert not list(trellis.resolved())
    trellis.advance("join", [[Transition("a", 0, 0)], [Transition("z", 0, 0)]])
    assert (
        "".join(transition.label for _, _, transition in trellis.resolved())
        == "a" + "z" * 5_001
    )


def test_edits_are_streamed_while_reading_long_conversation():
    rng, n_read = random.Random(1), 0

    def generate_turns():
        nonlocal n_read
        for n_read in range(20_000):
            role = "s" if n_read == 0 else rng.choice(["au"[n_read % 2]] * 9 + ["u"])
            yield {
                "first_state": 0,
                "last_state": None,
                "role": role,
                "fault": rng.choice([None] * 9 + ["blank"]),
            }

    assert (
        max(
            n_read - n_emitted
            for n_emitted, _ in enumerate(
                conversations._find_min_cost_path(EditCosts(), generate_turns())
            )
        )
        < 30
    )


def test_pruned_search_matches_exhaustive_search():
    rng = random.Random(2)
    for rows in (
        validate_turns(random_turns(rng, rng.randrange(5))) for _ in range(100)
    ):
        assert find_min_cost_repair(rows) == find_min_cost_repair(rows, try_all=True)


@pytest.mark.parametrize("piece_rows", [conversations.SEGMENT_ROWS, 5, 1])
def test_repairs_have_min_cost_for_any_segment_size(spark, piece_rows):
    rng = random.Random(3)
    turns_by_id = {
        conv_id: random_turns(rng, rng.randint(1, 12))
        for conv_id in [None, *range(300)]
    }
    for roles in product(["system", "user", "assistant", "tool"], repeat=4):
        turns_by_id[len(turns_by_id)] = [
            (i, role, f"Turn {i}" + rng.choice(["", "."]))
            for i, role in enumerate(roles)
        ]
    expected = {
        conv_id: reference_report(turns) for conv_id, turns in turns_by_id.items()
    }
    assert (
        reports(repair_conversations(table(spark, turns_by_id), piece_rows=piece_rows))
        == expected
    )


def test_long_conversations_are_segmented_and_survive_executor_loss(
    spark, as_on_a_large_corpus
):
    rng = random.Random(4)
    turns_by_id = {n: random_turns(rng, 4) for n in range(20)}
    turns_by_id[20] = random_turns(rng, 400)
    turns_by_id[21] = [(i, "user", f"Question {i}?") for i in range(201)]
    turns_by_id[22] = [(i, "tool", f"ties with its deletion {i}") for i in range(200)]
    turns_by_id[23] = [(7, "user", "Again.")] * 300
    result = repair_conversations(table(spark, turns_by_id), piece_rows=16)
    simulate_executor_loss(spark)
    assert reports(result) == {
        conv_id: reference_report(turns) for conv_id, turns in turns_by_id.items()
    }
    assert (
        max(
            n
            for *_, n in result.edits()
            .filter("edit != 'I'")
            .groupBy("conv_id", "piece")
            .count()
            .collect()
        )
        <= 16
    )


def test_repair_matches_hand_computed_example(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "assistant", "Hi."),
        (2, "assistant", "Hello"),
        (2, "assistant", "Hello"),
    ]
    result = repair_conversations(
        table(spark, {1: [*turns, (5, "user", None), (6, "user", "Bye!")]})
    )
    assert sorted_tuples(
        result.edits(), "step", "edit", "cost", "role", "turn", "fault"
    ) == [
        (0, "K", 0, "system", 0, None),
        (1, "R", 2, "user", 1, None),
        (2, "K", 1, "assistant", 2, "truncated"),
        (3, "D", 3, "assistant", 2, "duplicate"),
        (4, "D", 3, "user", 5, "blank"),
        (5, "K", 0, "user", 6, None),
        (6, "I", 2, "assistant", None, None),
    ]
    assert [text for _, text in sorted_tuples(result.turns(), "step", "text")] == [
        "Be brief.",
        "Hi.",
        "Hello",
        "Bye!",
        "",
    ]
    assert reports(result)[1][:-1] == (2, 1, 1, 1, 4, 11, "KRKDDKI")


def test_custom_edit_costs_change_repairs(spark):
    turns_df = table(spark, {1: [(0, "user", "One?"), (1, "user", "Two?")]})
    audits = [
        repair_conversations(turns_df, costs).report().first().audit
        for costs in (EditCosts(), EditCosts(9), EditCosts(9, 1))
    ]
    assert audits == ["KR", "KIKI", "DD"]
    with pytest.raises(ValueError):
        EditCosts(insert=0)


def test_handles_long_texts_extreme_turn_numbers_and_conflicting_columns(spark):
    turns_by_id = {
        1: [
            (-(1 << 62), "user", "é" * 3_000_000 + "?"),
            (1 << 61, "assistant", "x" + " " * 1_000_000),
        ]
    }
    turns_df = corpora.with_conflicting_columns(
        table(spark, turns_by_id), "fault", "piece", "is_repeat", "cost", "conversation"
    )
    assert (
        reports(repair_conversations(turns_df))
        == reports(repair_conversations(turns_df, piece_rows=1))
        == {1: reference_report(turns_by_id[1])}
    )


def test_empty_table(spark, tmp_path):
    assert jobs.repaired_conversations(
        spark, corpora.write_tables(tmp_path, conversations=table(spark, {}))
    ).isEmpty()
    assert repair_conversations(table(spark, {})).report().isEmpty()
