"""Find the minimum-cost edits that make conversation turns alternate, using a shortest path with integer weights.

The high bits of a weight hold the cost. The low bits hold the audit string (the sequence of edit codes), one octal
digit per edit, left-aligned and zero-padded. Comparing weights therefore orders repairs by cost and breaks ties by
the ASCII order of the audit string. The search only needs ``min``, and the audit is decoded from the minimum weight.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

# Delete, Insert, Keep and Rerole (change role), in ASCII order. Encoded as the digits 1 to 4.
EDIT_CODES = "DIKR"
TO_DIGITS = str.maketrans(EDIT_CODES, "1234")
TO_LETTERS = str.maketrans("1234", EDIT_CODES, "0")
DIGIT_BITS = 3

# A valid conversation is either empty, or an optional system turn followed by user/assistant pairs.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
NEXT_STATE = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
CLOSING_INSERTS = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}

# (first letter of the role, defect), where the defect is 'blank', 'duplicate', 'truncated' or None.
Row = tuple[str, str | None]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for retaining a truncated turn. Keeping a turn is otherwise free."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                f"edits must cost at least 1, and truncation at least 0: {self}"
            )


class EditStep(NamedTuple):
    """A turn in the repaired conversation: its edit code, source row index, and role if newly assigned."""

    edit: str
    source: int | None
    role: str | None


def _next_expected_role(state: int) -> tuple[str, int]:
    """Return the next expected role and the state it leads to."""
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


def _outgoing_edges(
    state: int, row: Row, costs: EditCosts
) -> Iterator[tuple[str, int, int]]:
    """Yield the edit codes, cost and next state of each transition that consumes ``row``.

    At most one insert is considered, since a second would only undo the first.
    """
    role_initial, defect = row
    for edits, cost, next_state in (
        ("", 0, state),
        ("I", costs.insert, _next_expected_role(state)[1]),
    ):
        yield edits + "D", cost + costs.delete, next_state
        if defect not in ("blank", "duplicate"):
            cost += costs.truncated if defect else 0
            yield edits + "R", cost + costs.rerole, _next_expected_role(next_state)[1]
            if (next_state, role_initial) in NEXT_STATE:
                yield edits + "K", cost, NEXT_STATE[next_state, role_initial]


class EditGraph:
    """A DAG whose nodes are (position in ``rows``, state) pairs and whose edges are edits."""

    def __init__(self, rows: Sequence[Row], costs: EditCosts):
        self.rows, self.costs = rows, costs
        self.audit_bits = DIGIT_BITS * (2 * len(rows) + max(CLOSING_INSERTS.values()))
        self.audit_mask = (1 << self.audit_bits) - 1

    def cost(self, weight: int) -> int:
        return weight >> self.audit_bits

    def audit(self, weight: int) -> str:
        return f"{weight & self.audit_mask:o}".translate(TO_LETTERS)

    def _prepend(self, edits: str, cost: int, weight: int) -> int:
        digits = (
            int(edits.translate(TO_DIGITS) or "0", 8) << self.audit_bits
            | weight & self.audit_mask
        )
        return (
            self.cost(weight) + cost
        ) << self.audit_bits | digits >> DIGIT_BITS * len(edits)

    def lightest(self, end: int | None) -> dict[int, int]:
        """Return the minimum path weight from each start state that can reach state ``end``.

        An ``end`` of None means the end of the conversation.
        """
        closing_inserts = CLOSING_INSERTS if end is None else {end: 0}
        suffix_weights = {
            state: self._prepend("I" * count, self.costs.insert * count, 0)
            for state, count in closing_inserts.items()
        }
        for row in reversed(self.rows):
            candidates = {
                state: [
                    self._prepend(edits, cost, suffix_weights[next_state])
                    for edits, cost, next_state in _outgoing_edges(
                        state, row, self.costs
                    )
                    if next_state in suffix_weights
                ]
                for state in STATES
            }
            suffix_weights = {
                state: min(weights) for state, weights in candidates.items() if weights
            }
        return suffix_weights

    def crossings(self, is_last: bool) -> list[tuple[int, int | None, int]]:
        """Return (start, end, compact weight) of the best path between each pair of states, for one segment.

        Audit strings for the same rows and start state are never prefixes of one another, so the compact weight
        only needs a single digit for their rank.
        """
        weights_by_end = {
            end: self.lightest(end) for end in ([None] if is_last else STATES)
        }
        transitions = []
        for start in STATES:
            weights = {
                end: weights_by_start[start]
                for end, weights_by_start in weights_by_end.items()
                if start in weights_by_start
            }
            ranked = enumerate(
                sorted(weights, key=lambda end: weights[end] & self.audit_mask)
            )
            transitions += [
                (start, end, self.cost(weights[end]) << DIGIT_BITS | rank)
                for rank, end in ranked
            ]
        return transitions

    def replay(self, audit: str, state: int) -> Iterator[EditStep]:
        """Apply the edits in ``audit``, starting from ``state``, and yield the resulting turns."""
        row_indices = iter(range(len(self.rows)))
        for edit in audit:
            source = None if edit == "I" else next(row_indices)
            if edit != "D":
                role, state = (
                    (None, NEXT_STATE[state, self.rows[source][0]])
                    if edit == "K"
                    else _next_expected_role(state)
                )
                yield EditStep(edit, source, role)


def resolve_boundary_states(
    segments: Sequence[Sequence[tuple[int, int | None, int]]],
) -> Iterator[tuple[int, int | None]]:
    """Yield each segment's start and end state on the conversation's best path, given the segments' ``crossings``."""
    suffix_weights: Mapping[int | None, int] = {None: 0}
    best_ends = []
    for transitions in reversed(segments):
        paths = [
            (weight + suffix_weights[end], start, end)
            for start, end, weight in transitions
            if end in suffix_weights
        ]
        best_paths = {
            state: min(path for path in paths if path[1] == state) for state in STATES
        }
        # Propagate only the cost: an earlier segment's edits come first in the audit string, so they break ties.
        suffix_weights = {
            state: weight >> DIGIT_BITS << DIGIT_BITS
            for state, (weight, _, _) in best_paths.items()
        }
        best_ends.append([end for _, _, end in best_paths.values()])
    state = START
    for end_states in reversed(best_ends):
        yield state, end_states[state]
        state = end_states[state]
