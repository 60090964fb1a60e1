"""Pure-Python reference implementations of conversation repair and round-trip summaries."""

import hashlib
import re
from collections import defaultdict
from functools import cache
from itertools import pairwise, product

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def group_by_conversation(rows):
    """Return the sorted (turn, role, text) tuples of each conversation, with null roles and texts as empty strings."""
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn, role or "", text or ""))
    for turns in grouped.values():
        turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    return dict(grouped)


def find_faults(turns):
    seen, faults = set(), []
    for _, role, text in turns:
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        faults.append(next(filter(checks.get, checks), None))
        seen.add((role, text))
    return faults


def _candidate_edits(role_initial, fault):
    """Return the (edit code, cost, resulting role initial) of every edit allowed on a row."""
    non_delete_edits = (
        [("K", 0, role_initial or "?"), ("R", 2, "u"), ("R", 2, "a")]
        if fault in (None, "truncated")
        else []
    )
    return [
        ("D", 3, ""),
        *(
            (code, cost + bool(fault), new_initial)
            for code, cost, new_initial in non_delete_edits
        ),
    ]


def brute_force_best_edits(rows):
    """Return the minimum (cost, audit) over all combinations of edits, with up to two inserts at each position."""
    inserts = [
        ("I" * len(roles), 2 * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]
    options_by_position = [
        inserts,
        *(options for row in rows for options in (_candidate_edits(*row), inserts)),
    ]
    candidates = (zip(*edits) for edits in product(*options_by_position))
    return min(
        (sum(costs), "".join(codes))
        for codes, costs, roles in candidates
        if VALID_ROLE_SEQUENCE.fullmatch("".join(roles))
    )


def search_best_edits(rows):
    """Return the minimum (cost, audit, role initials) tuple, using a memoized search pruned by the role regex."""

    @cache
    def solve_suffix(index, role_prefix, insert_count):
        solutions = (
            [(0, "", "")]
            if index == len(rows) and VALID_ROLE_SEQUENCE.fullmatch(role_prefix)
            else []
        )
        transitions = (
            [(index + 1, 0, *edit) for edit in _candidate_edits(*rows[index])]
            if index < len(rows)
            else []
        )
        transitions += [
            (index, insert_count + 1, "I", 2, role_initial)
            for role_initial in "ua"
            if insert_count < 2
        ]
        for next_index, next_insert_count, code, cost, role_initial in transitions:
            if any(
                VALID_ROLE_SEQUENCE.fullmatch(role_prefix + role_initial + suffix)
                for suffix in ("", "a", "ua")
            ):
                if tail := solve_suffix(
                    next_index,
                    (role_prefix + role_initial).replace("uau", "u"),
                    next_insert_count,
                ):
                    solutions.append(
                        (cost + tail[0], code + tail[1], role_initial + tail[2])
                    )
        return min(solutions, default=None)

    for index in reversed(range(len(rows))):
        for role_prefix in ("", "s", "u", "ua", "su", "sua"):
            solve_suffix(index, role_prefix, 0)
    return solve_suffix(0, "", 0)


def reference_repair(turns):
    """Return the cost, the audit string and the (role, text) pairs of the repaired turns."""
    cost, audit, role_initials = search_best_edits(
        [(role[:1], fault) for (_, role, _), fault in zip(turns, find_faults(turns))]
    )
    turns_iter = iter(turns)
    initials_iter = iter(role_initials)
    repaired = []
    for code in audit:
        _, role, text = (None, "", "") if code == "I" else next(turns_iter)
        if code != "D":
            new_role = {"u": "user", "a": "assistant"}.get(next(initials_iter))
            repaired.append((role if code == "K" else new_role, text))
    return cost, audit, repaired


def expected_repair_summary(turns):
    """Return the gap, blank, duplicate, truncated and illegal counts, then the repair's cost, audit and digest."""
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    faults = find_faults(turns)
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        previous[1][:1] + current[1][:1] not in ("su", "ua", "au")
        for previous, current in pairwise(turns)
    )
    cost, audit, repaired = reference_repair(turns)
    fault_counts = map(faults.count, ("blank", "duplicate", "truncated"))
    return (
        gaps,
        *fault_counts,
        illegal_transitions,
        cost,
        audit,
        sha256("\n".join(f"{role}:{text}" for role, text in repaired)),
    )


def expected_round_trip_summary(turns):
    """Return the count and digest of the turns, and the length and digest of the concatenated assistant text."""
    assistant_text = "".join(text for _, role, text in turns if role == "assistant")
    return (
        len(turns),
        sha256("".join(f"{role}\n{text}\n" for _, role, text in turns)),
        len(assistant_text),
        sha256(assistant_text),
    )
