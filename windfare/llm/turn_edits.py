"""Minimum-cost edits that normalize a conversation to an optional system turn followed by user/assistant pairs.

This is a shortest-path search over a four-state machine, advanced one turn at a time. Only the *frontier* is
carried between turns, and each turn stores one byte of backpointers.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import cache
from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
BLANK = "blank"
DUPLICATE = "duplicate"
TRUNCATED = "truncated"

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)


class EditCosts(NamedTuple):
    """Cost per edit type. Keeping a turn is free; ``truncated`` is added for each truncated turn not deleted."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


class Edit(NamedTuple):
    """A single edit operation. ``role`` is the role assigned to an inserted or relabelled turn."""

    letter: str
    cost: int
    role: str | None = None


class Transition(NamedTuple):
    """The cheapest transition between two states. For a given source state, ``order`` sorts by edit letters."""

    cost: int
    order: tuple[Edit, ...] | int


# Transitions keyed by (source state, target state).
type Moves = Mapping[tuple[int, int], Transition]
# Active states and their costs relative to the cheapest, sorted lexicographically by edit sequence.
type Frontier = tuple[tuple[int, int], ...]


def _next_role_and_state(state: int) -> tuple[str, int]:
    """Return the next expected role (user or assistant) and the resulting state."""
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


def _enumerate_insertions(
    state: int, costs: EditCosts
) -> Iterator[tuple[int, tuple[Edit, ...]]]:
    """Yield the state and edits after zero, one and two insertions. A third would only revisit a state."""
    edits = ()
    for _ in range(3):
        yield state, edits
        role, state = _next_role_and_state(state)
        edits += (Edit(INSERT, costs.insert, role),)


@cache
def turn_moves(initial: str, fault: str | None, costs: EditCosts) -> Moves:
    """Return the transitions for one turn. Each ``order`` holds any preceding insertions, then the turn's edit."""
    penalty = costs.truncated * (fault == TRUNCATED)
    transitions = {}
    for source in STATES:
        for state, insertions in _enumerate_insertions(source, costs):
            role, next_state = _next_role_and_state(state)
            candidates = [(state, Edit(DELETE, costs.delete))]
            if fault not in (BLANK, DUPLICATE):
                keep_edit = Edit(KEEP, penalty)
                rerole_edit = Edit(REROLE, costs.rerole + penalty, role)
                candidates.append(
                    (next_state, keep_edit if initial == role[0] else rerole_edit)
                )
                if (state, initial) == (START, "s"):
                    candidates.append((AFTER_SYSTEM, keep_edit))
            for target, edit in candidates:
                transition = Transition(
                    len(insertions) * costs.insert + edit.cost, (*insertions, edit)
                )
                transitions[source, target] = min(
                    transition, transitions.get((source, target), transition)
                )
    return transitions


@cache
def closing_edits(state: int, costs: EditCosts) -> tuple[Edit, ...]:
    """Return the insertions needed to complete a conversation that ends in ``state``."""
    return next(
        edits
        for target, edits in _enumerate_insertions(state, costs)
        if target in (START, AFTER_ASSISTANT)
    )


def advance_frontier(
    frontier: Frontier, transitions: Moves, costs: EditCosts
) -> tuple[Frontier, int]:
    """Return the next frontier and a backpointer byte that packs each state's predecessor into two bits.

    No path in a frontier is a prefix of another, so extending paths preserves their lexicographic order.
    Any state can emulate another with two insertions and a deletion, so states with a larger cost gap are pruned.
    """
    best: dict[int, tuple] = {}
    for rank, (source, cost) in enumerate(frontier):
        for target in STATES:
            if transition := transitions.get((source, target)):
                candidate = cost + transition.cost, rank, transition.order, source
                best[target] = min(candidate, best.get(target, candidate))
    min_cost = min(candidate[0] for candidate in best.values())
    ranked = [
        (target, best[target][0] - min_cost)
        for target in sorted(best, key=lambda target: best[target][1:])
    ]
    next_frontier = tuple(
        entry for entry in ranked if entry[1] <= 2 * costs.insert + costs.delete
    )
    return next_frontier, sum(
        candidate[-1] << 2 * target for target, candidate in best.items()
    )


@cache
def advance_over_turn(
    frontier: Frontier, initial: str, fault: str | None, costs: EditCosts
) -> tuple[Frontier, int]:
    """Advance the frontier by one turn. There are few frontiers and turn types, so most calls hit the cache."""
    return advance_frontier(frontier, turn_moves(initial, fault, costs), costs)


def best_final_state(frontier: Frontier, costs: EditCosts) -> int:
    """Return the state with the lowest total cost, including its closing insertions."""
    return min(
        frontier,
        key=lambda entry: entry[1] + costs.insert * len(closing_edits(entry[0], costs)),
    )[0]


def trace_best_path(backpointers: Sequence[int], state: int) -> list[tuple[int, int]]:
    """Backtrack from ``state`` and return the best path as (source, target) pairs in forward order."""
    path = []
    for byte in reversed(backpointers):
        source = byte >> 2 * state & 3
        path.append((source, state))
        state = source
    return path[::-1]
