"""Test conversation repair against an exhaustive edit search. All turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from functools import cache
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import lit

from docferry.llm import alignment
from docferry.llm.alignment import compute_alignments
from docferry.llm.conversations import (
    repair_conversations,
    build_repair_report,
    get_repaired_turns,
)
from tests.support import to_multiset, create_df, collect_sorted

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLE_NAMES = {"u": "user", "a": "assistant"}


def find_min_cost_edits(
    role_codes: list[str], defects: list[str | None]
) -> tuple[int, str, str]:
    """Return the minimum cost, its audit string and the repaired role codes.

    Tries every edit after every valid prefix.
    """

    @cache
    def solve(pos: int, prev_role: str, n_inserts: int) -> tuple:
        expected_role = "a" if prev_role == "u" else "u"
        candidates = (
            [(0, "", "")]
            if pos == len(role_codes) and prev_role in ("", "a")
            else [(1e9, "", "")]
        )

        def add_candidate(cost: int, op: str, role_code: str, *next_state) -> None:
            suffix = solve(*next_state)
            candidates.append((cost + suffix[0], op + suffix[1], role_code + suffix[2]))

        if n_inserts < 3:
            add_candidate(2, "I", expected_role, pos, expected_role, n_inserts + 1)
        if pos < len(role_codes):
            add_candidate(3, "D", "", pos + 1, prev_role, 0)
            if defects[pos] in (None, "truncated"):
                add_candidate(
                    2 + bool(defects[pos]),
                    "R",
                    expected_role,
                    pos + 1,
                    expected_role,
                    0,
                )
                if role_codes[pos] == expected_role or (role_codes[pos], prev_role) == (
                    "s",
                    "",
                ):
                    add_candidate(
                        int(bool(defects[pos])),
                        "K",
                        role_codes[pos],
                        pos + 1,
                        role_codes[pos],
                        0,
                    )
        return min(candidates)

    for pos in range(len(role_codes), 0, -1):
        solve(pos, "", 0)
    return solve(0, "", 0)


def expected_report(turns: list[tuple]) -> tuple:
    """Compute the expected report values from one conversation's (turn, role, text) rows."""
    turns = [(turn_number, role or "", text or "") for turn_number, role, text in turns]
    turns.sort(
        key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode())
    )
    defects, seen = [], set()
    for _, role, text in turns:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        is_duplicate = (role, text) in seen
        checks = {
            "blank": not last_char,
            "duplicate": is_duplicate,
            "truncated": last_char not in ".!?",
        }
        defects.append(next(filter(checks.get, checks), None))
        seen.add((role, text))
    role_codes = [role[:1] for _, role, _ in turns]
    cost, audit, repaired_codes = find_min_cost_edits(role_codes, defects)
    assert re.fullmatch("(s?(ua)+)?", repaired_codes)
    turn_iter = iter(turns)
    code_iter = iter(repaired_codes)
    lines = []
    for op in audit:
        _, role, text = (0, "", "") if op == "I" else next(turn_iter)
        if op != "D":
            role_code = next(code_iter)
            lines.append(f"{role if op == 'K' else ROLE_NAMES[role_code]}:{text}")
    turn_numbers = {turn_number for turn_number, *_ in turns} - {None}
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(defects.count, ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in pairwise(role_codes)),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def expected_edits(codes: str) -> tuple:
    defects = [
        "blank" if c == "-" else "truncated" if c.isupper() else None for c in codes
    ]
    return find_min_cost_edits(list(codes.lower()), defects)


def test_short_patterns_get_min_cost_audit_with_lexicographic_tie_break():
    for length in range(5):
        for codes in map("".join, product("suaxSUA-", repeat=length)):
            assert [result[:3] for result in compute_alignments(codes)] == [
                expected_edits(codes)
            ], codes


@pytest.mark.parametrize("stretch", [1, 3, 24])
def test_audit_is_independent_of_chunk_size(monkeypatch, stretch):
    monkeypatch.setattr(alignment, "STRETCH_TURNS", stretch)
    rng = random.Random(stretch)
    for _ in range(60):
        alphabet = rng.choice(["uauasxUAS-", "s--x", "uuuA"])
        codes = "".join(rng.choices(alphabet, k=rng.randrange(70)))
        assert compute_alignments(codes)[0][:3] == expected_edits(codes), codes


def test_repair_matches_hand_computed_example(spark):
    turns = [
        (1, 0, "system", "Be brief."),
        (1, 1, "assistant", "Hello"),
        (1, 4, "user", "Why? "),
        (1, 4, "user", "Why? "),
        (1, 5, "user", " "),
    ]
    parts = repair_conversations(create_df(spark, turns, TURN_SCHEMA))
    report = build_repair_report(parts).drop("repaired_sha256")
    assert collect_sorted(report) == [(1, 2, 1, 1, 1, 3, 11, "KDKDDI")]
    assert collect_sorted(get_repaired_turns(parts), "place", "role", "text") == [
        (0, "system", "Be brief."),
        (1, "user", "Why? "),
        (2, "assistant", ""),
    ]


@pytest.mark.parametrize("part_turns", [1_024, 7])
def test_report_matches_brute_force_for_any_part_size(spark, cluster_like, part_turns):
    rng = random.Random(3)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "u2", "", None]
    turns = []
    for _ in range(900):
        conv_id = rng.choice([0, rng.randrange(90), rng.choice([*range(90), None])])
        turn_number = rng.choice([None, *range(300 if conv_id == 0 else 12)])
        defective_text = rng.choice([None, " \n", "Same.", f"Cut {rng.random()}"])
        text = defective_text if rng.random() < 0.4 else f"É {rng.random()}!\n"
        turns.append((conv_id, turn_number, rng.choice(roles), text))
    turns += [turns[0]] * 20 + [
        (91, None, None, None),
        (92, 1, "user", "long " * 200_000),
    ]
    turns_by_conv = defaultdict(list)
    for conv_id, *turn in turns:
        turns_by_conv[conv_id].append(turn)

    conflicting_columns = dict.fromkeys(
        ["conversation", "part", "place", "cost", "count"], lit("x")
    )
    parts = repair_conversations(
        create_df(spark, turns, TURN_SCHEMA).withColumns(conflicting_columns),
        part_turns,
    )
    expected = [
        (conv_id, *expected_report(rows)) for conv_id, rows in turns_by_conv.items()
    ]
    assert to_multiset(build_repair_report(parts).collect()) == to_multiset(expected)
    assert parts.filter("conv_id = 0").count() == -(
        -len(turns_by_conv[0]) // part_turns
    )


def test_empty_input_returns_empty_output(spark):
    parts = repair_conversations(create_df(spark, [], TURN_SCHEMA))
    assert (
        build_repair_report(parts).collect()
        == get_repaired_turns(parts).collect()
        == []
    )
