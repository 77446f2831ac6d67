"""Wagner-Fischer alignment to find the minimum-cost edits that make conversation roles alternate.

A conversation is valid if its role initials match `(s?(ua)+)?`. Its turns are aligned with every
string in that grammar whose length could still beat the best alignment so far, within the Ukkonen
band given by that alignment's cost. Ties are broken by the lexicographically smallest edit script
(`audit`).

Each turn is encoded as one character: the role initial `s`, `u` or `a`, or `x` for any other role;
uppercase if the turn is truncated; and `-` if it must be deleted. A long conversation is split into
chunks, each aligned once per pair of possible entry and exit states of the grammar. This produces
the same edit script in linear time and lets separate tasks align the chunks.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

REROLE, INSERT, DELETE, TRUNCATED = 2, 2, 3, 1
MUST_GO = "-"
STRETCH_TURNS = 24

START, OPENED, ASKED, ANSWERED, END = range(5)
"""Grammar states: initial; after a system, user or assistant turn; and after a valid final turn."""

_STATE_AFTER = {"s": OPENED, "u": ASKED, "a": ANSWERED}
_INNER_STATES = (START, OPENED, ASKED, ANSWERED)

# Minimum cost of moving off a diagonal, on top of the base cost shared by all alignments.
_SHIFT = min(INSERT, DELETE - TRUNCATED)


class Alignment(NamedTuple):
    cost: int
    audit: str
    """The edit script, one letter per edit: K (keep), R (change role), D (delete), I (insert)."""

    target: str
    """The role initials after the edits are applied."""

    entry: int
    exit: int


def compute_alignments(
    codes: str, is_first: bool = True, is_last: bool = True
) -> list[Alignment]:
    """Return the best alignment of consecutive turns for each pair of entry and exit states.

    Results are sorted by edit script. A complete conversation has exactly one result.
    """
    entry_states = [START] if is_first else _INNER_STATES
    state_pairs = [
        (entry, exit)
        for entry in entry_states
        for exit in ([END] if is_last else _INNER_STATES)
    ]
    if len(codes) <= STRETCH_TURNS:
        alignments = (_find_best_alignment(codes, *pair) for pair in state_pairs)
    else:
        chunks = [
            codes[start : start + STRETCH_TURNS]
            for start in range(0, len(codes), STRETCH_TURNS)
        ]
        chunk_alignments = [
            compute_alignments(
                chunk,
                is_first and chunk_number == 1,
                is_last and chunk_number == len(chunks),
            )
            for chunk_number, chunk in enumerate(chunks, 1)
        ]
        alignments = (
            _concat_alignments(chunk_alignments, *pair) for pair in state_pairs
        )
    return sorted(filter(None, alignments), key=lambda alignment: alignment.audit)


def find_min_cost_path(
    chunk_alignments: Sequence[Sequence], entry: int, exit: int
) -> list[int] | None:
    """Return the index of each chunk's alignment on the minimum-cost path, or None if none exists.

    Ties are broken by the smallest edit script, given candidates in `compute_alignments` order.
    Only `entry`, `exit` and `cost` are read. Every edit script of a non-final chunk ends on the
    chunk's last turn, so none is a prefix of another and per-chunk order determines overall order.
    """
    suffix_costs = [{exit: (0, None)}]
    for options in reversed(chunk_alignments):
        best_by_entry = {}
        for index, option in enumerate(options):
            if option.exit in suffix_costs[-1]:
                candidate = (option.cost + suffix_costs[-1][option.exit][0], index)
                best_by_entry[option.entry] = min(
                    candidate, best_by_entry.get(option.entry, candidate)
                )
        suffix_costs.append(best_by_entry)
    if entry not in suffix_costs[-1]:
        return None
    path, state = [], entry
    for options in chunk_alignments:
        path.append(suffix_costs.pop()[state][1])
        state = options[path[-1]].exit
    return path


def _concat_alignments(
    chunk_alignments: list[list[Alignment]], entry: int, exit: int
) -> Alignment | None:
    if (path := find_min_cost_path(chunk_alignments, entry, exit)) is None:
        return None
    costs, audits, targets, *_ = zip(
        *(options[index] for options, index in zip(chunk_alignments, path))
    )
    return Alignment(sum(costs), "".join(audits), "".join(targets), entry, exit)


def _find_best_alignment(codes: str, entry: int, exit: int) -> Alignment | None:
    turns = codes.replace(MUST_GO, "")
    targets = _enumerate_targets(entry, exit, 2 * len(turns) + 2)
    best = (math.inf, "", "")
    for target in sorted(targets, key=lambda target: abs(len(target) - len(turns))):
        if _SHIFT * abs(len(target) - len(turns)) > best[0]:
            break
        if aligned := _align(turns, target, best[0], may_append=exit == END):
            best = min(
                best,
                (aligned[0], _insert_required_deletions(aligned[1], codes), target),
            )
    extra_cost, audit, target = best
    base_cost = DELETE * codes.count(MUST_GO) + TRUNCATED * sum(map(str.isupper, turns))
    return (
        None
        if extra_cost == math.inf
        else Alignment(base_cost + extra_cost, audit, target, entry, exit)
    )


def _enumerate_targets(entry: int, exit: int, max_length: int) -> list[str]:
    """Return the role sequences of up to `max_length` turns that lead from `entry` to `exit`."""
    alternating = ("au" if entry == ASKED else "ua") * max_length
    sequences = [alternating, "s" + alternating] if entry == START else [alternating]
    prefixes = sorted(
        {
            sequence[:length]
            for sequence in sequences
            for length in range(max_length + 1)
        }
    )
    accepting_states = (START, ANSWERED) if exit == END else (exit,)
    return [
        target
        for target in prefixes
        if _STATE_AFTER.get(target[-1:], entry) in accepting_states
    ]


def _align(
    turns: str, target: str, max_cost: float, may_append: bool
) -> tuple[int, str] | None:
    """Return the cost and smallest edit script from `turns` to `target`, or None above `max_cost`.

    Cell (i, j) holds the best first edit for aligning `turns[i:]` with `target[j:]`. The matrix is
    filled backwards so that the traceback visits edits left to right and can break ties
    lexicographically.
    """
    n, m = len(turns), len(target)
    band_margin = (
        n + m if max_cost == math.inf else (max_cost // _SHIFT - abs(m - n)) // 2
    )
    low = min(0, m - n) - band_margin
    high = max(0, m - n) + band_margin
    cells = {(n, m): (0, "", None)}
    for i in range(n if may_append else n - 1, -1, -1):
        for j in range(min(m, i + high), max(0, i + low) - 1, -1):
            target_role, edits = target[j : j + 1], []
            if target_role in ("u", "a"):
                edits.append((INSERT, "I", (i, j + 1)))
            if i < n:
                edits.append((DELETE - TRUNCATED * turns[i].isupper(), "D", (i + 1, j)))
                if turns[i].lower() == target_role:
                    edits.append((0, "K", (i + 1, j + 1)))
                elif target_role in ("u", "a"):
                    edits.append((REROLE, "R", (i + 1, j + 1)))
            if candidates := [
                (cost + cells[dest][0], edit, dest)
                for cost, edit, dest in edits
                if dest in cells
            ]:
                cells[i, j] = min(candidates)
    if (0, 0) not in cells or cells[0, 0][0] > max_cost:
        return None
    audit, position = "", (0, 0)
    while position:
        _, edit, position = cells[position]
        audit += edit
    return cells[0, 0][0], audit


def _insert_required_deletions(audit: str, codes: str) -> str:
    """Add a deletion to the edit script for each `MUST_GO` turn, at the earliest valid position."""
    edits, merged = iter(audit), []
    for code in codes:
        merged.append("D" if code == MUST_GO else next(edits))
        while merged[-1] == "I":
            merged.append(next(edits))
    return "".join([*merged, *edits])
