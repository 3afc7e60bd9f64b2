"""A state machine for valid chat turn order, and minimum-cost edits to repair invalid sequences.

A conversation may start with a system message. User and assistant then alternate, a tool message
may appear between two assistant turns, and the final message must be from the assistant. The state
is the role of the latest message.
"""

import functools
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

START, END = "start", "end"
ROLE_TRANSITIONS = {
    START: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant",),
}
# Common aliases, mapped to their canonical roles.
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "function": "tool",
}
# Repairs never create system or tool messages, because a model would trust those more.
_SPEAKERS = ("user", "assistant")


@dataclass(frozen=True)
class EditCosts:
    """Costs of merging a turn into the previous one, relabeling it, or inserting an empty one."""

    merge: int = 2
    relabel: int = 3
    insert: int = 4


class Edit(NamedTuple):
    """An edit to one turn: its resulting ``role`` and any empty messages ``inserted`` before it."""

    cost: int
    role: str
    inserted: tuple[str, ...] = ()
    merged: bool = False


Choices = Mapping[str, Sequence[Edit]]


@functools.cache
def choices_for(role: str | None, costs: EditCosts) -> Choices:
    """Return each state's candidate edits for a ``role`` turn. ``END`` ends the conversation."""
    return {
        state: tuple(_generate_edits(state, role, costs)) for state in ROLE_TRANSITIONS
    }


def _generate_edits(state: str, role: str | None, costs: EditCosts) -> Iterator[Edit]:
    if role != END and (role == state or state in _SPEAKERS):
        yield Edit(costs.merge + costs.relabel * (role != state), state, merged=True)
    inserted: tuple[str, ...] = ()
    for _ in range(len(_SPEAKERS) + 1):
        insert_cost = costs.insert * len(inserted)
        if role == END and state == "assistant":
            yield Edit(insert_cost, END, inserted)
        for next_role in ROLE_TRANSITIONS[state]:
            if role != END and (next_role == role or next_role in _SPEAKERS):
                yield Edit(
                    insert_cost + costs.relabel * (next_role != role),
                    next_role,
                    inserted,
                )
        state = next(
            next_role for next_role in ROLE_TRANSITIONS[state] if next_role in _SPEAKERS
        )
        inserted += (state,)


def find_min_cost_paths(steps: Sequence[Choices], state: str) -> dict[str, list[Edit]]:
    """Return the minimum-cost edit sequence from ``state`` to each reachable final state.

    Uses dynamic programming. Ties are broken by choice order, so the result is deterministic.
    """
    path_costs, history = {state: 0}, []
    for choices in steps:
        next_costs: dict[str, int] = {}
        backpointers = {}
        for prev_state, cost in path_costs.items():
            for edit in choices[prev_state]:
                if cost + edit.cost < next_costs.get(edit.role, math.inf):
                    next_costs[edit.role], backpointers[edit.role] = cost + edit.cost, (
                        prev_state,
                        edit,
                    )
        path_costs = next_costs
        history.append(backpointers)
    paths = {}
    for final_state in path_costs:
        state, path = final_state, []
        for backpointers in reversed(history):
            state, edit = backpointers[state]
            path.append(edit)
        paths[final_state] = path[::-1]
    return paths
