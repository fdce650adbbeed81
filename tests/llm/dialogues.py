"""Pure-Python reference implementation of conversation repair, used to verify the operator. All turns are synthetic."""

import hashlib
import random
import re
from itertools import pairwise, product

Turn = tuple[int | None, str | None, str | None]

WHITESPACE = " \t\n\v\f\r"
EDIT_COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}


def random_turns(rng: random.Random, n: int) -> list[Turn]:
    """Generate turns with invalid roles, every fault type, and missing, duplicate or null turn numbers."""
    roles = (
        ["user"] * 4
        + ["assistant"] * 3
        + ["system", "system", "tool", "usher", "", None]
    )
    texts = [None, "", " \n", "Same.", "Same."]
    return [
        (
            rng.choice([None, *range(n + 2)]),
            rng.choice(roles),
            rng.choice(
                [
                    *texts,
                    f"cut {i}",
                    f"cut.\xa0{i}",
                    *(f"Turn {i}{end}" for end in [*"....!?", ". \t"] * 2),
                ]
            ),
        )
        for i in range(n)
    ]


def validate_turns(turns: list[Turn]) -> list[tuple]:
    """Sort the turns, detect their faults and return ``(turn, role, text, fault)`` rows."""
    filled = [
        (turn, " " if role is None else role, " " if text is None else text)
        for turn, role, text in turns
    ]
    rows, seen = [], set()
    for turn, role, text in sorted(
        filled, key=lambda row: (row[0] is not None, row[0] or 0, row[1:])
    ):
        last_char = text.rstrip(WHITESPACE)[-1:]
        faults = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
            None: True,
        }
        rows.append(
            (
                turn,
                role,
                text,
                next(fault for fault, applies in faults.items() if applies),
            )
        )
        seen.add((role, text))
    return rows


def _candidate_edits(
    role: str, text: str, fault: str | None
) -> list[tuple[int, str, tuple]]:
    """Return ``(cost, edit code, resulting turns)`` for each edit allowed on a turn."""
    retaining_edits = [("K", role), ("R", "user"), ("R", "assistant")] * (
        fault not in ("blank", "duplicate")
    )
    return [
        (3, "D", ()),
        *(
            (EDIT_COSTS[edit] + (fault == "truncated"), edit, ((new_role, text),))
            for edit, new_role in retaining_edits
        ),
    ]


def _candidate_insertions(max_insertions: int) -> list[tuple[int, str, tuple]]:
    choices = (
        product([("user", ""), ("assistant", "")], repeat=n)
        for n in range(max_insertions + 1)
    )
    return [
        (2 * len(turns), "I" * len(turns), turns)
        for choice in choices
        for turns in choice
    ]


def _role_initials(turns: tuple) -> str:
    return "".join(role[:1] or "?" for role, _ in turns)


def _extend_repairs(repairs: list[tuple], edits: list[tuple]) -> list[tuple]:
    extended = (
        (cost + edit_cost, audit + edit, turns + new_turns)
        for cost, audit, turns in repairs
        for edit_cost, edit, new_turns in edits
    )
    return [
        repair
        for repair in extended
        if re.fullmatch("s?(ua)*u?", _role_initials(repair[2]))
    ]


def find_min_cost_repair(
    rows: list[tuple], try_all: bool = False
) -> tuple[int, str, tuple]:
    """Return ``(cost, audit, repaired turns)``. Unless ``try_all`` is set, prune to the best prefix per last role."""
    repairs = [(0, "", ())]
    for _, *row in rows:
        repairs = _extend_repairs(
            _extend_repairs(repairs, _candidate_insertions(2)), _candidate_edits(*row)
        )
        if not try_all:
            repairs = list(
                {
                    _role_initials(repair[2][-1:]): repair
                    for repair in sorted(repairs, reverse=True)
                }.values()
            )
    complete = _extend_repairs(repairs, _candidate_insertions(2))
    return min(
        repair
        for repair in complete
        if re.fullmatch("(s?(ua)+)?", _role_initials(repair[2]))
    )


def reference_report(turns: list[Turn]) -> tuple:
    """Return the expected ``RepairResult.report`` row for a conversation, without its id."""
    rows = validate_turns(turns)
    cost, audit, repaired = find_min_cost_repair(rows)
    turn_numbers = {turn for turn, *_ in rows} - {None}
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *(
            sum(row[3] == fault for row in rows)
            for fault in ("blank", "duplicate", "truncated")
        ),
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)),
        cost,
        audit,
        hashlib.sha256(
            "\n".join(f"{role}:{text}" for role, text in repaired).encode()
        ).hexdigest(),
    )
