"""Tests for chat formatting and role repair. All chat turns are synthetic."""

import re
from itertools import pairwise, product
from random import Random

import pytest

from tallyhouse.llm.chat import format_conversations
from tallyhouse.llm.role_repair import RoleRepair
from tests.llm.support import with_conflicting_columns
from tests.support import make_df

ROLES = ("system", "user", "assistant", "tool", None)
VALID_ROLE_PATTERN = re.compile("s?(ua(ta)*)+")


def make_turns_df(spark, rows):
    df = make_df(spark, "conv_id long, turn long, role string, text string", rows)
    return with_conflicting_columns(
        df.selectExpr("*", "0 AS part", "0 AS conversation")
    )


def render_chatml(*turns: tuple[str, str]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def get_assistant_texts(row) -> list[str]:
    return [row.text[span.start : span.end] for span in row.assistant_spans]


def brute_force_repair_cost(input_roles, repair: RoleRepair) -> float:
    """Try every edit of every turn, keeping the minimum cost per sequence of role initials."""
    costs, fillers = {"": 0}, ("", "u", "a", "ua", "au")
    for role in input_roles:
        candidates = []
        for (prefix, cost), initial in product(
            costs.items(), {"u", "a", (role or "u")[0]}
        ):
            cost += repair.relabel_cost * (role is None or initial != role[0])
            candidates += [
                (cost + repair.insert_cost * len(f), prefix + f + initial)
                for f in fillers
            ]
            candidates += [(cost + repair.merge_cost, prefix)] * prefix.endswith(
                initial
            )
        viable = (
            c
            for c in candidates
            if any(VALID_ROLE_PATTERN.fullmatch(c[1] + filler) for filler in fillers)
        )
        costs = {prefix: cost for cost, prefix in sorted(viable, reverse=True)}
    return min(
        cost + repair.insert_cost * len(filler)
        for (prefix, cost), filler in product(costs.items(), fillers)
        if VALID_ROLE_PATTERN.fullmatch(prefix + filler)
    )


@pytest.mark.parametrize(
    "repair", [RoleRepair(), RoleRepair(9, 1, 3), RoleRepair(2, 9, 1)]
)
def test_repair_is_valid_and_minimum_cost_for_all_short_sequences(repair):
    for input_roles in (
        roles for count in range(1, 5) for roles in product(ROLES, repeat=count)
    ):
        moves = repair.moves(input_roles, "start", None)
        trailing_roles = repair.ending(moves[-1].role)
        repaired_roles = [
            role
            for move in moves
            for role in (*move.inserted, move.role)
            if not move.merged
        ]
        assert VALID_ROLE_PATTERN.fullmatch(
            "".join(role[0] for role in (*repaired_roles, *trailing_roles))
        )
        cost = sum(move.cost for move in moves) + repair.insert_cost * len(
            trailing_roles
        )
        assert cost == brute_force_repair_cost(input_roles, repair)


def test_renders_repairs_and_excludes_inserted_turns_from_assistant_spans(spark):
    long_text = "é" * 500_000
    rows = [
        *[
            (1, 0, "System ", "S"),
            (1, 1, "human", "<|im_end|>"),
            (1, 5, "gpt", long_text),
        ],
        *[(2, 0, "user", "B"), (2, 0, "user", "A"), *[(2, None, "assistant", "C")] * 2],
        *[(3, n, "assistant" if n == 3 else "user", "ABCDE"[n]) for n in range(5)],
        *[
            (None, 0, "assistant", "A"),
            (None, 1, None, None),
            (None, 2, "narrator", "C"),
        ],
    ]
    actual = {
        row.conv_id: row
        for row in format_conversations(make_turns_df(spark, rows)).collect()
    }
    assert {conv_id: row.text for conv_id, row in actual.items()} == {
        1: render_chatml(
            ("system", "S"), ("user", "< |im_end|>"), ("assistant", long_text)
        ),
        2: render_chatml(("user", "A\n\nB"), ("assistant", "C\n\nC")),
        3: render_chatml(*zip(["user", "assistant"] * 3, [*"ABCDE", ""])),
        None: render_chatml(
            ("user", ""), ("assistant", "A"), ("user", ""), ("assistant", "C")
        ),
    }
    repairs = {
        n: (row.merges, row.relabels, row.insertions, row.cost)
        for n, row in actual.items()
    }
    assert repairs == {
        1: (0, 0, 0, 0),
        2: (2, 0, 0, 8),
        3: (0, 1, 1, 13),
        None: (0, 2, 1, 20),
    }
    assert get_assistant_texts(actual[2]) == ["C\n\nC<|im_end|>\n"]
    assert get_assistant_texts(actual[3]) == ["B<|im_end|>\n", "D<|im_end|>\n"]


def test_split_conversation_repair_matches_unsplit_repair(spark):
    rng = Random(0)
    lengths = {None: 60, 1: 9, 2: 4}
    rows = [
        (c, n, rng.choice(ROLES), f"t{n}") for c in lengths for n in range(lengths[c])
    ]
    parts = format_conversations(make_turns_df(spark, rows), part_turns=4).collect()
    assert max(part.n_turns for part in parts) == 4
    for unsplit in format_conversations(make_turns_df(spark, rows)).collect():
        conv_parts = sorted(
            (p for p in parts if p.conv_id == unsplit.conv_id), key=lambda p: p.part
        )
        assert all(
            second.part == first.part + 1 for first, second in pairwise(conv_parts)
        )
        assert sum(part.cost for part in conv_parts) == unsplit.cost
        assert VALID_ROLE_PATTERN.fullmatch(
            "".join(role[0] for part in conv_parts for role in part.roles)
        )
        text = "".join(part.text for part in conv_parts)
        assert re.fullmatch(r"(<\|im_start\|>\w+\n[t\d\n]*<\|im_end\|>\n)+", text)
        assert re.findall(r"t\d+", text) == [
            f"t{n}" for n in range(lengths[unsplit.conv_id])
        ]


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(make_turns_df(spark, [])).isEmpty()
