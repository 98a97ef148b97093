"""Find the minimum-cost edits that make a chat role sequence valid, using dynamic programming.

The automaton's state is the role of the last message. Turns are never dropped: each one starts a
new message or merges into the current one, may be relabeled with a different role, and may have
empty messages inserted before it.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

START_STATE = ""
UNREACHABLE = (math.inf, None)


@dataclass(frozen=True)
class RoleGrammar:
    """Allowed role transitions, valid final roles and the cost of each type of repair."""

    follows: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            START_STATE: ("user", "system"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant",),
        }
    )
    last: Sequence[str] = ("assistant",)
    aliases: Mapping[str, str] = field(
        default_factory=lambda: {
            "human": "user",
            "bot": "assistant",
            "gpt": "assistant",
            "model": "assistant",
            "developer": "system",
            "function": "tool",
        }
    )
    merge_cost: int = 2
    insert_cost: int = 3
    relabel_cost: int = 5
    # Filling in a missing or unknown role is cheap because no valid label is overwritten.
    unknown_cost: int = 1


class RepairStep(NamedTuple):
    """The repair for one turn: empty messages inserted before it, its role, merge flag and cost."""

    inserted: tuple[str, ...]
    role: str
    merges: bool
    cost: int


class RoleRepairer:
    """Precomputes a grammar's minimum-cost transitions and searches them for the best repair."""

    def __init__(self, grammar: RoleGrammar):
        self.grammar = grammar
        self.states = list(grammar.follows)
        self._moves = {
            input_role: {
                state: self._steps_from(state, input_role) for state in self.states
            }
            for input_role in (*self.states, None)
        }
        # Map each state that can reach a final role to the empty messages needed to get there.
        self.endings = {}
        for state in self.states:
            insertions = self._bridges(state)
            suffixes = [
                (*insertions[role], role) for role in grammar.last if role in insertions
            ]
            if state in grammar.last or suffixes:
                self.endings[state] = (
                    () if state in grammar.last else min(suffixes, key=len)
                )
        if START_STATE not in self.endings:
            raise ValueError("the grammar allows no chat")

    def known_role(self, role: str | None) -> str | None:
        """Normalize a role to its canonical name in the grammar, or return None if unknown."""
        name = (role or "").strip().lower()
        name = self.grammar.aliases.get(name, name)
        return name if name != START_STATE and name in self.grammar.follows else None

    def paths(
        self, roles: Sequence[str | None], state: str
    ) -> dict[str, tuple[int, tuple | None]]:
        """Map each reachable end state to its minimum cost and a reversed linked list of steps."""
        best_paths = {state: (0, None)}
        for role in roles:
            next_paths = {}
            for state, (cost, backpointer) in best_paths.items():
                for step in self._moves[role][state]:
                    if cost + step.cost < next_paths.get(step.role, UNREACHABLE)[0]:
                        next_paths[step.role] = (cost + step.cost, (step, backpointer))
            best_paths = next_paths
        return best_paths

    def steps(
        self, roles: Sequence[str | None], state: str, goal: str | None
    ) -> list[RepairStep]:
        """Return the minimum-cost steps from ``state`` to ``goal``, or to a valid end if None."""
        best_paths = self.paths(roles, state)
        steps = []
        backpointer = best_paths[goal or self.cheapest_end(best_paths)][1]
        while backpointer:
            step, backpointer = backpointer
            steps.append(step)
        return steps[::-1]

    def cheapest_end(self, best_paths: Mapping[str, tuple]) -> str:
        def total_cost(state: str) -> int:
            return (
                best_paths[state][0]
                + len(self.endings[state]) * self.grammar.insert_cost
            )

        return min(
            (state for state in best_paths if state in self.endings), key=total_cost
        )

    def _steps_from(self, state: str, input_role: str | None) -> list[RepairStep]:
        grammar = self.grammar

        def label_cost(role: str) -> int:
            return (
                0
                if role == input_role
                else grammar.relabel_cost if input_role else grammar.unknown_cost
            )

        steps = [
            RepairStep(
                inserted,
                role,
                False,
                label_cost(role) + len(inserted) * grammar.insert_cost,
            )
            for role, inserted in self._bridges(state).items()
        ]
        if state != START_STATE:
            steps.append(
                RepairStep((), state, True, label_cost(state) + grammar.merge_cost)
            )
        return steps

    def _bridges(self, state: str) -> dict[str, tuple[str, ...]]:
        """Find the shortest insertion sequence from ``state`` to each reachable role, using BFS."""
        insertions = dict.fromkeys(self.grammar.follows[state], ())
        queue = list(insertions)
        for role in queue:
            for next_role in self.grammar.follows[role]:
                if next_role not in insertions:
                    insertions[next_role] = (*insertions[role], role)
                    queue.append(next_role)
        return insertions
