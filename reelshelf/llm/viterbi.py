"""Online Viterbi decoding, which emits each decision as soon as it is final instead of at the end of the input.

The lowest-cost path into a state is its *survivor*. The survivors' backpointers form a tree of reference-counted
nodes, and a branch is released as soon as no survivor uses it. When a level of the tree has one node left, all
survivors descend from it, so its transition is final (Šrámek, Brejová and Vinař 2007). Only the
unresolved suffixes are kept in memory.
"""

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple


class Transition(NamedTuple):
    """A transition into ``state``. The labels of the transitions out of any one state must be prefix-free."""

    label: Any
    cost: int
    state: int


@dataclass(slots=True, eq=False)
class _Node:
    parent: "_Node | None"
    move: Transition
    cost: int
    # One reference per child, plus one while the node is a survivor.
    n_references: int = 1

    def release(self) -> None:
        """Decrement the reference count, cascading to the parent when it reaches zero."""
        node = self
        while node is not None:
            node.n_references -= 1
            node = None if node.n_references else node.parent


class Trellis:
    """Find the lowest-cost path from ``initial_state``, breaking ties by lexicographic order of the labels.

    Survivors whose cost exceeds the minimum by more than ``margin`` are pruned. Pruning is lossless if no state can
    later recover more than the margin. Without it, a state that is never re-entered would block all output.
    """

    def __init__(self, initial_state: int, margin: float):
        self._margin = margin
        # Sorted by full unresolved suffix, so comparing survivors' ranks is equivalent to comparing their suffixes.
        self._survivors = [_Node(None, Transition(None, 0, initial_state), 0)]
        self._levels: deque[tuple[Any, list[_Node]]] = deque()
        self._resolved_state = initial_state

    def __len__(self) -> int:
        """Return the number of items whose transition is not yet final."""
        return len(self._levels)

    def outcomes(self) -> list[Transition]:
        """Return each survivor's full path as a single transition, labelled with its rank in path order."""
        return [
            Transition(rank, node.cost, node.move.state)
            for rank, node in enumerate(self._survivors)
        ]

    def advance(self, item: Any, transitions: Sequence[Iterable[Transition]]) -> None:
        """Consume one item, given the ``transitions`` it allows out of each state."""
        best_by_state = {}
        for rank, survivor in enumerate(self._survivors):
            for transition in transitions[survivor.move.state]:
                # Break cost ties on the full suffix: the survivor's rank, then the transition's label.
                candidate = (survivor.cost + transition.cost, (rank, transition))
                best_by_state[transition.state] = min(
                    best_by_state.get(transition.state, candidate), candidate
                )
        max_cost = min(best_by_state.values())[0] + self._margin
        beam = sorted(
            (suffix, cost)
            for cost, suffix in best_by_state.values()
            if cost <= max_cost
        )
        prev_survivors = self._survivors
        self._survivors = [
            _Node(prev_survivors[rank], transition, cost)
            for (rank, transition), cost in beam
        ]
        for node in self._survivors:
            node.parent.n_references += 1
        for node in prev_survivors:
            node.release()
        self._levels.append((item, self._survivors))

    def resolved(self) -> Iterator[tuple[Any, int, Transition]]:
        """Pop the items that all survivors agree on, yielding ``(item, previous state, transition)`` for each."""
        while self._levels:
            item, nodes = self._levels[0]
            ancestor, *others = (node for node in nodes if node.n_references)
            if others:
                return
            self._levels.popleft()
            prev_state, self._resolved_state, ancestor.parent = (
                self._resolved_state,
                ancestor.move.state,
                None,
            )
            yield item, prev_state, ancestor.move
