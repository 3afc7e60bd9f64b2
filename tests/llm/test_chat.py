"""Test role repair against a brute-force search of valid sequences. All turns are synthetic."""

import functools
import math
import random
import re
from itertools import product

import pytest

from clickloom.llm.chat import Template, format_conversations
from clickloom.llm.turn_order import (
    END,
    START,
    EditCosts,
    find_min_cost_paths,
    choices_for,
)
from tests.support import collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["system", "user", "assistant", "tool", None]
VALID_ROLE_SEQUENCE = re.compile("s?ua([ut]a)*")
SHORT_TEMPLATE = Template("[{role}]", "[/]", "+")


def brute_force_alignment_cost(roles, costs):
    """Return the minimum cost of aligning the turns with any valid message sequence."""
    role_codes = [role and role[0] for role in roles]

    def get_relabel_cost(turn_index, target_role):
        if role_codes[turn_index] == target_role:
            return 0
        return costs.relabel if target_role in "ua" else math.inf

    @functools.cache
    def align(num_turns, messages):
        if not messages:
            return math.inf if num_turns else 0
        insert_cost = costs.insert if messages[-1] in "ua" else math.inf
        candidate_costs = [align(num_turns, messages[:-1]) + insert_cost]
        if num_turns:
            prefix_cost = min(
                align(num_turns - 1, messages[:-1]),
                align(num_turns - 1, messages) + costs.merge,
            )
            candidate_costs.append(
                prefix_cost + get_relabel_cost(num_turns - 1, messages[-1])
            )
        return min(candidate_costs)

    tails = (
        tail
        for size in range(len(roles) + 1)
        for tail in product(["ua", "ta"], repeat=size)
    )
    return min(
        align(len(roles), head + "".join(tail))
        for tail in tails
        for head in ("ua", "sua")
    )


@pytest.mark.parametrize("costs", [EditCosts(), EditCosts(5, 7, 1), EditCosts(1, 1, 9)])
def test_role_repair_has_minimum_cost(costs):
    for roles in (
        roles for size in range(1, 5) for roles in product(ROLES, repeat=size)
    ):
        path = find_min_cost_paths(
            [choices_for(role, costs) for role in (*roles, END)], START
        )[END]
        repaired_roles = [
            role
            for edit in path
            if not edit.merged
            for role in (*edit.inserted, edit.role)
        ]
        assert VALID_ROLE_SEQUENCE.fullmatch(
            "".join(role[0] for role in repaired_roles[:-1])
        )
        assert sum(edit.cost for edit in path) == brute_force_alignment_cost(
            roles, costs
        )


def test_repairs_known_examples_and_edge_cases(frame):
    long_text = "x" * 300_000
    rows = [(1, 0, "system", "s"), (1, 1, " Human", "q"), *[(1, 2, "GPT", "añ")] * 2]
    rows += [(2, 0, "user", "q"), (2, 1, "user", "r"), (2, 2, "assistant", None)]
    rows += [(3, None, None, "a"), (3, 5, "user", long_text)]
    rows += [(4, 0, "assistant", "a"), (None, 0, "user", "")]
    formatted_df = format_conversations(
        frame(rows, TURNS_SCHEMA), template=SHORT_TEMPLATE
    )
    assert collect_sorted_rows(
        formatted_df, "conv_id", "text", "n_merged", "n_relabelled", "n_inserted"
    ) == [
        (None, "[user][/][assistant][/]", 0, 0, 1),
        (1, "[system]s[/][user]q[/][assistant]añ[/]", 0, 0, 0),
        (2, "[user]q+r[/][assistant][/]", 1, 0, 0),
        (3, f"[user]{long_text}[/][assistant]a[/]", 0, 1, 0),
        (4, "[user][/][assistant]a[/]", 0, 0, 1),
    ]
    valid_row = formatted_df.filter("conv_id = 1").first()
    assert [valid_row.text[start:end] for start, end in valid_row.assistant_spans] == [
        "añ"
    ]


def test_splitting_long_conversations_preserves_repair_cost(frame):
    rng = random.Random(1)
    rows = [
        (conv_id, turn // 2, rng.choice(ROLES), f"<{turn}>")
        for conv_id, num_turns in [(1, 300), (2, 8), (3, 7), (None, 30)]
        for turn in range(num_turns)
    ]
    turns_df = frame(rows + rows[:40], TURNS_SCHEMA)
    parts = (
        format_conversations(turns_df, template=SHORT_TEMPLATE, part_turns=7)
        .orderBy("part")
        .collect()
    )
    assert max(part.n_turns for part in parts) == 7
    for conversation in format_conversations(
        turns_df, template=SHORT_TEMPLATE
    ).collect():
        conversation_parts = [
            part for part in parts if part.conv_id == conversation.conv_id
        ]
        text = "".join(part.text for part in conversation_parts)
        assert sum(part.cost for part in conversation_parts) == conversation.cost
        assert VALID_ROLE_SEQUENCE.fullmatch(
            re.sub(r"\[(\w)\w+\][<>+\d]*\[/\]", r"\1", text)
        )
        assert re.findall(r"<\d+>", text) == re.findall(r"<\d+>", conversation.text)


def test_handles_empty_input(frame):
    assert format_conversations(frame([], TURNS_SCHEMA)).isEmpty()
