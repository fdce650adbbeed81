"""Repair the turn structure of conversations with minimum-cost edits.

A valid conversation is empty, or has an optional system turn followed by user/assistant turn pairs. Roles are
matched by their first letter. A repair is a path through the four-state machine for that pattern, which
a task finds while streaming the turns (``viterbi.py``).

A conversation too long for one task is split into segments, identified by the ``piece`` column. Each segment is first
solved from every possible start state. The same search over those summaries resolves the boundary states, and each
segment is then repaired between its start and end state. The edits do not depend on where the boundaries fall.
"""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import groupby, product
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelshelf.functions.formulas import literal, aliased_columns
from reelshelf.llm.arrays import BLOCK_BYTES, Batches, split_batches
from reelshelf.llm.frames import join_lookup_table, with_leader_by_key
from reelshelf.llm.viterbi import Transition, Trellis
from reelshelf.operators.combine import union_by_name
from reelshelf.operators.ranking import sort_rows
from reelshelf.sources.workspace import PersistFn, materialize, scratch

SEGMENT_ROWS = 20_000

# A state is the role of the previous turn. For each state, map the allowed role initials to the next state.
_STATES = _NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
_TRANSITIONS = (
    {"s": _SYSTEM, "u": _USER},
    {"u": _USER},
    {"a": _ASSISTANT},
    {"u": _USER},
)
_ROLE_BY_STATE = {_USER: "user", _ASSISTANT: "assistant"}

_WHITESPACE_LITERAL = literal(" \t\n\v\f\r")
_FAULT_EXPR = f"""
    CASE WHEN trim(TRAILING {_WHITESPACE_LITERAL} FROM text) = '' THEN 'blank'
         WHEN is_repeat THEN 'duplicate'
         WHEN right(trim(TRAILING {_WHITESPACE_LITERAL} FROM text), 1) NOT IN ('.', '!', '?') THEN 'truncated' END"""
_TURN_SORT_COLUMNS = ["turn", "role", "text"]

_EDIT_SCHEMA = """
    piece long, step long, edit string, cost long, role string, text string,
    turn long, given_role string, fault string"""
_REPORT_METRICS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_ROW_BYTES = 128


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a turn is free; ``truncated`` is a penalty for retaining a truncated turn."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError("Every edit must cost something.")

    def of(self, edit: str, fault: str | None) -> int:
        """Return the cost of applying ``edit`` (K, R, D or I) at a turn with the given fault."""
        penalty = self.truncated * (fault == "truncated")
        return {
            "K": penalty,
            "R": self.rerole + penalty,
            "D": self.delete,
            "I": self.insert,
        }[edit]

    @property
    def margin(self) -> int:
        """The pruning margin of the search.

        Two inserts complete a pair from any state, and one more edit then matches any transition from another state.
        """
        return 2 * self.insert + max(self.delete, self.insert)


def _advance_state(state: int, n_turns: int = 1) -> int:
    """Return the state after ``n_turns`` turns that each have the expected role."""
    for _ in range(n_turns):
        state = _ASSISTANT if state == _USER else _USER
    return state


@cache
def _turn_transitions(
    costs: EditCosts, initial: str, fault: str | None
) -> list[list[Transition]]:
    """Return, per state, the cheapest transition to each next state: up to two inserts, then the turn's own edit."""
    transitions = []
    for state in _STATES:
        candidates = []
        for n_inserts, edit in product(
            range(3), "D" if fault in ("blank", "duplicate") else "DKR"
        ):
            pre_edit_state = _advance_state(state, n_inserts)
            next_state = {
                "D": pre_edit_state,
                "K": _TRANSITIONS[pre_edit_state].get(initial),
                "R": _advance_state(pre_edit_state),
            }[edit]
            if next_state is not None:
                candidates.append(
                    Transition(
                        "I" * n_inserts + edit,
                        n_inserts * costs.insert + costs.of(edit, fault),
                        next_state,
                    )
                )
        candidates.sort(
            key=lambda transition: (transition.cost, transition.label), reverse=True
        )
        transitions.append(
            list({transition.state: transition for transition in candidates}.values())
        )
    return transitions


def _final_transitions(
    costs: EditCosts, last_state: int | None
) -> list[list[Transition]]:
    """Return the final transitions per state: accept only ``last_state`` if given, else complete a pair by inserts."""
    if last_state is not None:
        return [
            [Transition("", 0, state)] if state == last_state else []
            for state in _STATES
        ]
    return [
        [Transition("I" * n_inserts, n_inserts * costs.insert, _NONE)]
        for n_inserts in (0, 2, 1, 0)
    ]


def _find_min_cost_path(
    costs: EditCosts, turns: Iterable[dict]
) -> Iterator[tuple[dict, int, Transition]]:
    """Yield the transitions of the minimum-cost path through one segment, each as soon as it is resolved."""
    trellis = None
    for turn in turns:
        if trellis is None:
            trellis = Trellis(turn["first_state"], costs.margin)
        trellis.advance(turn, _turn_transitions(costs, turn["role"][:1], turn["fault"]))
        yield from trellis.resolved()
    trellis.advance(turn, _final_transitions(costs, turn["last_state"]))
    yield from trellis.resolved()


def _repair_segment(costs: EditCosts, turns: Iterable[dict]) -> Iterator[dict]:
    step = 0
    for turn, state, transition in _find_min_cost_path(costs, turns):
        for edit_idx, edit in enumerate(transition.label):
            role = (
                _ROLE_BY_STATE[_advance_state(state, edit_idx + 1)]
                if edit in "IR"
                else turn["role"]
            )
            row = (
                {"piece": turn["piece"], "text": ""}
                if edit == "I"
                else {**turn, "given_role": turn["role"]}
            )
            yield {
                **row,
                "step": step,
                "edit": edit,
                "cost": costs.of(edit, turn["fault"]),
                "role": role,
            }
            step += 1


def _summarise_segment(costs: EditCosts, turns: Iterable[dict]) -> Iterator[dict]:
    """Summarise a segment as a single step, with a transition from each start state to each reachable end state."""
    trellises = [Trellis(state, costs.margin) for state in _STATES]
    for turn in turns:
        for trellis in trellises:
            trellis.advance(
                None, _turn_transitions(costs, turn["role"][:1], turn["fault"])
            )
    yield {
        "piece": turn["piece"],
        "moves": [trellis.outcomes() for trellis in trellises],
    }


def _resolve_boundary_states(
    costs: EditCosts, pieces: Iterable[dict]
) -> Iterator[dict]:
    """Yield each segment's start and end state. The last segment has no end state, so it completes the conversation."""
    trellis = Trellis(_NONE, costs.margin)

    def emit_resolved(last_segment_id: int | None = None) -> Iterator[dict]:
        for segment_id, state, transition in trellis.resolved():
            if segment_id is not None:
                last_state = None if segment_id == last_segment_id else transition.state
                yield {
                    "piece": segment_id,
                    "first_state": state,
                    "last_state": last_state,
                }

    for segment in pieces:
        yield from emit_resolved()
        trellis.advance(
            segment["piece"],
            [
                [Transition(**fields) for fields in transitions]
                for transitions in segment["moves"]
            ],
        )
    trellis.advance(None, _final_transitions(costs, None))
    yield from emit_resolved(segment["piece"])


def _build_report(edits: Iterable[dict]) -> Iterator[dict]:
    counts = Counter()
    audit = bytearray()
    digest = hashlib.sha256()
    previous, separator = None, ""
    for edit in edits:
        audit += edit["edit"].encode()
        counts["cost"] += edit["cost"]
        if edit["edit"] != "D":
            digest.update(f"{separator}{edit['role']}:{edit['text']}".encode())
            separator = "\n"
        if edit["edit"] == "I":
            continue
        counts[edit["fault"]] += 1
        if previous:
            counts["illegal"] += previous["given_role"][:1] + edit["given_role"][
                :1
            ] not in ("su", "ua", "au")
            if previous["turn"] is not None:
                counts["gaps"] += max(edit["turn"] - previous["turn"] - 1, 0)
        previous = edit
    metrics = {name: min(counts[name], (1 << 63) - 1) for name in _REPORT_METRICS}
    yield {**metrics, "audit": audit.decode(), "repaired_sha256": digest.hexdigest()}


def _map_sorted_groups(
    df: DataFrame, keys: list[str], func, output_ddl: str
) -> DataFrame:
    """Apply ``func`` to each group of consecutive rows with equal ``conv_id`` and ``keys``.

    The result has ``conv_id`` and the columns in ``output_ddl``. Rows are streamed, so no group is held in memory.
    """
    schema = StructType(
        [df.schema["conv_id"], *StructType.fromDDL(output_ddl)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        output_rows, n_bytes = [], 0
        input_rows = (
            row for block in split_batches(batches) for row in block.to_pylist()
        )
        for (conv_id, *_), group in groupby(input_rows, itemgetter("conv_id", *keys)):
            for row in func(group):
                output_rows.append({**row, "conv_id": conv_id})
                n_bytes += _ROW_BYTES + len(row.get("text", ""))
                if n_bytes >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)
                    output_rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def _compute_edits(pieces: DataFrame, costs: EditCosts) -> DataFrame:
    turns = pieces.select(
        "conv_id", "piece", "first_state", "last_state", *_TURN_SORT_COLUMNS, "fault"
    )
    return _map_sorted_groups(
        turns, ["piece"], partial(_repair_segment, costs), _EDIT_SCHEMA
    )


def _partition_by_conversation(turns: DataFrame) -> DataFrame:
    """Partition by conversation, sort the turns within each partition, and add each turn's ``fault``."""
    is_repeat = "row_number() OVER (PARTITION BY conv_id, role, text ORDER BY turn) > 1"
    flagged_df = turns.repartition("conv_id").select(
        "*", *aliased_columns(is_repeat=is_repeat)
    )
    segment_columns = aliased_columns(
        piece="0L", first_state=str(_NONE), last_state="int(NULL)", fault=_FAULT_EXPR
    )
    return flagged_df.sortWithinPartitions(
        "conv_id", *_TURN_SORT_COLUMNS, "is_repeat"
    ).select("*", *segment_columns)


def _split_into_segments(
    turns: DataFrame, costs: EditCosts, piece_rows: int, persist: PersistFn
) -> DataFrame:
    """Split into segments, each sorted within one partition, and add the boundary states and each turn's ``fault``."""
    # A unique id as a tiebreaker lets identical turns be spread over several range partitions.
    numbered_df = persist(turns).withColumn("number", monotonically_increasing_id())
    sorted_df = sort_rows(numbered_df, ["conv_id", *_TURN_SORT_COLUMNS, "number"])
    content_hash = "unhex(sha2(to_json(struct(conv_id, role, text)), 256))"
    segmented_df = sorted_df.select(
        "*",
        *aliased_columns(
            place="position", piece=f"position div {piece_rows}", wording=content_hash
        ),
    )
    flagged_df = with_leader_by_key(segmented_df, "wording", persist).withColumn(
        "is_repeat", expr("place != leader")
    )
    classified_df = persist(
        flagged_df.select(
            "conversation",
            "conv_id",
            "piece",
            "place",
            *_TURN_SORT_COLUMNS,
            *aliased_columns(fault=_FAULT_EXPR),
        )
    )

    def partition_by_segment(df: DataFrame) -> DataFrame:
        return df.repartition("piece").sortWithinPartitions("place")

    summaries_df = _map_sorted_groups(
        partition_by_segment(
            classified_df.select("conv_id", "piece", "place", "role", "fault")
        ),
        ["piece"],
        partial(_summarise_segment, costs),
        "piece long, moves array<array<struct<label int, cost long, state int>>>",
    )
    states_df = _map_sorted_groups(
        summaries_df.repartition("conv_id").sortWithinPartitions("conv_id", "piece"),
        ["conv_id"],
        partial(_resolve_boundary_states, costs),
        "piece long, first_state int, last_state int",
    )
    states_df = persist(
        states_df.selectExpr("struct(conv_id) AS conversation", "* EXCEPT (conv_id)")
    )
    return partition_by_segment(
        classified_df.join(states_df, ["conversation", "piece"])
    )


@dataclass(frozen=True)
class RepairResult:
    """The edits from ``repair_conversations``, for unsegmented (``whole``) and segmented (``long``) conversations."""

    whole: DataFrame
    long: DataFrame | None

    def edits(self) -> DataFrame:
        """Return one row per edit. ``piece, step`` give the order within each ``conv_id``.

        ``edit`` is K, R, D or I for keep, rerole, delete or insert, and ``cost`` is its cost. ``role, text`` describe
        the turn after the edit. ``turn, given_role, fault`` describe the input turn, and are null for an insert.
        """
        return union_by_name(df for df in (self.whole, self.long) if df is not None)

    def turns(self) -> DataFrame:
        """Return the repaired conversations as ``conv_id, piece, step, role, text``."""
        return (
            self.edits()
            .where("edit != 'D'")
            .select("conv_id", "piece", "step", "role", "text")
        )

    def report(self) -> DataFrame:
        """Return one row per conversation, summarising its faults and the edits applied.

        ``gaps`` counts missing turn numbers between the first and last turn, ``blank, duplicate, truncated`` count
        faults, and ``illegal`` counts invalid role transitions between adjacent turns. ``audit`` concatenates the edit
        codes, and ``repaired_sha256`` is the digest of the repaired ``role:text`` lines. The digest must be computed
        sequentially, so each conversation is streamed through a single task.
        """
        edit_dfs = [self.whole]
        if self.long is not None:
            edit_dfs.append(
                self.long.repartition("conv_id").sortWithinPartitions(
                    "conv_id", "piece", "step"
                )
            )
        output_ddl = ", ".join(
            [
                *(f"{name} long" for name in _REPORT_METRICS),
                "audit string",
                "repaired_sha256 string",
            ]
        )
        return union_by_name(
            _map_sorted_groups(
                edits.drop("piece", "step"), ["conv_id"], _build_report, output_ddl
            )
            for edits in edit_dfs
        )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), piece_rows: int = SEGMENT_ROWS
) -> RepairResult:
    """Repair the conversations in ``turns`` (``conv_id, turn, role, text``); other columns are ignored.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and text. A null role or text becomes a single
    space, and all rows with a null ``conv_id`` form one conversation. A turn's fault is the first that applies:
    ``blank`` if it is all whitespace, ``duplicate`` if an earlier turn has the same role and text (including repeated
    rows), and ``truncated`` if it does not end in ``.``, ``!`` or ``?``. Blank and duplicate turns are deleted, and
    inserted turns have empty text. Ties between equal-cost repairs are broken by the ASCII order of their edit codes.
    Empty input produces no edits.

    Texts may have any length. No task processes more than ``piece_rows`` turns of a conversation at a time.
    """
    cleaned_exprs = {
        name: f"coalesce(make_valid_utf8(string({name})), ' ')"
        for name in ("role", "text")
    }
    turns = turns.select(
        "conv_id", *aliased_columns(turn="bigint(turn)", **cleaned_exprs)
    )
    oversized_df = (
        turns.groupBy("conv_id")
        .agg(*aliased_columns(size="count(*)"))
        .where(f"size > {piece_rows}")
    )
    if oversized_df.isEmpty():
        return RepairResult(
            _compute_edits(_partition_by_conversation(turns), costs), None
        )

    # Wrap the id in a struct to make the join null-safe.
    join_key = "struct(conv_id) AS conversation"
    with_size_df = join_lookup_table(
        turns.selectExpr("*", join_key),
        materialize(oversized_df.selectExpr(join_key, "size")),
        "conversation",
    )
    with scratch(turns.sparkSession) as persist:
        segments_df = _split_into_segments(
            with_size_df.where("size IS NOT NULL").drop("size"),
            costs,
            piece_rows,
            persist,
        )
        long_edits_df = materialize(_compute_edits(segments_df, costs))
    return RepairResult(
        _compute_edits(
            _partition_by_conversation(with_size_df.where("size IS NULL")), costs
        ),
        long_edits_df,
    )
