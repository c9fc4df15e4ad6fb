"""Minimum-cost repair of chat role sequences, using dynamic programming over a state machine.

The state is the previous turn's role. Each input turn gets one action: after any inserted empty
turns, it starts a new turn or is merged into the previous one, and may be relabelled. Turns are
never dropped. Cost matrices compose by min-plus product, so a sequence can be solved in chunks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from math import inf
from typing import NamedTuple

import numpy as np

START, SYSTEM, USER, ASSISTANT, TOOL = STATES = (
    "start",
    "system",
    "user",
    "assistant",
    "tool",
)
# Roles allowed after each state. A conversation must end with an assistant turn.
VALID_TRANSITIONS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER, TOOL),
    TOOL: (ASSISTANT,),
}
# A repair must not turn ordinary text into system instructions or tool output.
_ASSIGNABLE_ROLES = (USER, ASSISTANT)


class RepairAction(NamedTuple):
    cost: float
    relabelled: bool
    inserted: tuple[str, ...]
    merged: bool
    role: str


@dataclass(frozen=True)
class RoleRepair:
    """Role sequence repair with configurable merge, insert and relabel costs.

    With the defaults, two consecutive turns with the same role are merged, a missing turn is
    inserted, and the middle of three same-role turns is relabelled. A role of None means unknown.
    """

    merge_cost: float = 4
    insert_cost: float = 6
    relabel_cost: float = 7

    def moves(
        self, roles: Sequence[str | None], start_state: str, end_state: str | None
    ) -> list[RepairAction]:
        """Return the minimum-cost actions to `end_state`, or to a valid ending if it is None."""
        states = self.cheapest_path(
            [self._costs[role] for role in roles], start_state, end_state
        )
        return [
            self._moves[transition] for transition in zip(roles, states, states[1:])
        ]

    def costs(self, roles: Iterable[str | None]) -> np.ndarray:
        """Return the matrix of minimum costs for these turns between every pair of states."""
        return compose_step_costs(self._costs[role] for role in roles)

    def ending(self, state: str) -> tuple[str, ...]:
        """Return the shortest sequence of empty turns that gives a valid ending from `state`."""
        return next(
            turns
            for turns in _iter_insertions(state)
            if (state, *turns)[-1] == ASSISTANT
        )

    def cheapest_path(
        self, step_costs: Sequence[np.ndarray], start_state: str, end_state: str | None
    ) -> list[str]:
        """Return the minimum-cost state path, including its start. Ties follow `STATES` order."""
        if end_state is None:
            costs_to_go = [
                np.array(
                    [self.insert_cost * len(self.ending(state)) for state in STATES]
                )
            ]
        else:
            costs_to_go = [
                np.array([0 if state == end_state else inf for state in STATES])
            ]
        for step_cost in step_costs[:0:-1]:
            costs_to_go.append((step_cost + costs_to_go[-1]).min(axis=1))
        path = [STATES.index(start_state)]
        for step_cost, remaining_cost in zip(step_costs, reversed(costs_to_go)):
            path.append(int((step_cost[path[-1]] + remaining_cost).argmin()))
        return [STATES[state] for state in path]

    @cached_property
    def _moves(self) -> dict[tuple[str | None, str, str], RepairAction]:
        """Map each (input role, from state, to state) to its minimum-cost action."""
        best_actions = {}
        for input_role in (None, *STATES[1:]):
            for state in STATES:
                for action in sorted(self._options(input_role, state)):
                    best_actions.setdefault((input_role, state, action.role), action)
        return best_actions

    @cached_property
    def _costs(self) -> dict[str | None, np.ndarray]:
        costs = {
            input_role: np.full((len(STATES),) * 2, inf)
            for input_role in (None, *STATES[1:])
        }
        for (input_role, from_state, to_state), action in self._moves.items():
            costs[input_role][
                STATES.index(from_state), STATES.index(to_state)
            ] = action.cost
        return costs

    def _options(self, input_role: str | None, state: str) -> Iterator[RepairAction]:
        for role in {input_role, *_ASSIGNABLE_ROLES} - {None}:
            relabelled = role != input_role
            cost = self.relabel_cost * relabelled
            if role == state:
                yield RepairAction(cost + self.merge_cost, relabelled, (), True, role)
            for turns in _iter_insertions(state):
                if role in VALID_TRANSITIONS[(state, *turns)[-1]]:
                    yield RepairAction(
                        cost + self.insert_cost * len(turns),
                        relabelled,
                        turns,
                        False,
                        role,
                    )


def compose_step_costs(step_costs: Iterable[np.ndarray]) -> np.ndarray:
    """Return the min-plus product of the cost matrices of one or more consecutive steps."""
    return reduce(
        lambda acc, step_cost: (acc[:, :, None] + step_cost).min(axis=1), step_costs
    )


def _iter_insertions(state: str) -> Iterator[tuple[str, ...]]:
    """Yield valid sequences of empty turns, shortest first. Longer ones would only add cycles."""
    queue: list[tuple[str, ...]] = [()]
    for turns in queue:
        yield turns
        next_roles = VALID_TRANSITIONS[(state, *turns)[-1]]
        queue += [
            (*turns, role)
            for role in next_roles
            if role in _ASSIGNABLE_ROLES and role not in turns
        ]
