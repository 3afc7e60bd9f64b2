"""Minimum-cost repair of conversation roles, and chat template rendering for training.

A conversation of typical length is aggregated and repaired as a single part. A longer one is split
into parts. Each part computes its cost between every pair of automaton states, the same dynamic
programming algorithm selects the boundary states, and the parts are then repaired in parallel. The
total cost is minimal in both cases, and no task holds a long conversation's full text in memory.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from io import StringIO
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.arrays import Batches
from clickloom.llm.frames import (
    Columns,
    checkpoint,
    map_batches,
    add_row_numbers,
    as_valid_utf8,
)
from clickloom.llm.turn_order import (
    ROLE_ALIASES,
    END,
    ROLE_TRANSITIONS,
    START,
    EditCosts,
    Edit,
    find_min_cost_paths,
    choices_for,
)
from clickloom.operators.joins import skew_join

_TURN_COLUMNS = ["unnumbered", "turn", "role", "digest"]
_RESULT_SCHEMA = """conv_id long, part long, text string, roles array<string>,
    assistant_spans array<struct<start: int, end: int>>,
    cost long, n_turns long, n_merged long, n_relabelled long, n_inserted long"""
_TRANSITIONS_TYPE = "array<struct<entry: string, exit: string, cost: long>>"


@dataclass(frozen=True)
class Template:
    """Chat template: message delimiters and the separator for merged turns. Defaults to ChatML."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joint: str = "\n\n"


def format_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    template: Template = Template(),
    part_turns: int = 1024,
) -> DataFrame:
    """Repair and render conversations from ``conv_id``, ``turn``, ``role`` and ``text`` columns.

    Returns one row per ``conv_id`` and 0-based ``part`` of up to ``part_turns`` turns. Each row has
    the rendered ``text``, the ``roles`` of the messages that start in it, the character ranges of
    non-inserted assistant turns (``assistant_spans``), the ``cost`` and a count per edit type.
    Concatenating the parts' texts in order gives the full rendered conversation.

    Roles are case-insensitive and may use common aliases; a null or unknown role is relabelled.
    Null text is treated as empty, and text is never truncated or modified. Rows are deduplicated.
    Turns with the same number are ordered by role and text hash, and unnumbered turns sort last.
    Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input
    returns no rows.
    """
    turns = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        _normalize_role().alias("role"),
        F.xxhash64(as_valid_utf8()).alias("digest"),
        as_valid_utf8(),
    )
    oversized = turns.groupBy("conv_id").count().filter(F.col("count") > part_turns)
    oversized = checkpoint(oversized.select("conv_id"))
    defaults = {
        "part": F.lit(0).cast("long"),
        "entry": F.lit(START),
        "exit": F.lit(END),
    }
    if oversized.isEmpty():
        turns = turns.withColumns(defaults)
    else:
        keys = skew_join(
            turns.drop("text"), oversized, ["conv_id"], "left_semi", nulls_match=True
        )
        turn_parts = _split_into_parts(keys.distinct(), costs, part_turns)
        turns = skew_join(
            turns, turn_parts, ["conv_id", *_TURN_COLUMNS], "left", nulls_match=True
        )
        turns = turns.withColumns(
            {name: F.coalesce(name, expr) for name, expr in defaults.items()}
        )
    parts = turns.groupBy("conv_id", *defaults).agg(
        F.sort_array(F.collect_set(F.struct(*_TURN_COLUMNS, "text"))).alias("turns")
    )
    parts = parts.select("conv_id", *defaults, "turns.role", "turns.text")
    return map_batches(parts, _repair_parts, _RESULT_SCHEMA, costs, template)


def _normalize_role() -> Column:
    canonical_roles = {
        role: role for role in ROLE_TRANSITIONS if role != START
    } | ROLE_ALIASES
    role_map = F.create_map(*map(F.lit, chain.from_iterable(canonical_roles.items())))
    return F.try_element_at(role_map, F.lower(F.trim("role")))


def _split_into_parts(
    turn_keys: DataFrame, costs: EditCosts, part_turns: int
) -> DataFrame:
    """Assign each turn a ``part``, with the part's minimum-cost ``entry`` and ``exit`` states."""
    turn_keys = add_row_numbers(turn_keys, ["conv_id"], _TURN_COLUMNS, "number")
    turn_keys = turn_keys.withColumn("part", F.floor(F.col("number") / part_turns))
    parts = turn_keys.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(F.struct("number", "role")))["role"].alias("role")
    )
    schema = f"conv_id long, part long, crossings {_TRANSITIONS_TYPE}"
    conversations = (
        map_batches(parts, _price_parts, schema, costs)
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("part", "crossings"))).alias("parts"))
        .select("conv_id", "parts.crossings")
    )
    schema = "conv_id long, part long, entry string, exit string"
    boundary_states = map_batches(conversations, _choose_states, schema, costs)
    return checkpoint(
        skew_join(turn_keys, boundary_states, ["conv_id", "part"], nulls_match=True)
    )


def _price_parts(batches: Batches, costs: EditCosts) -> Iterator[Columns]:
    def compute_transitions(roles: list[str | None]) -> list[tuple[str, str, int]]:
        steps = [choices_for(role, costs) for role in roles]
        return [
            (entry_state, exit_state, sum(edit.cost for edit in path))
            for entry_state in ROLE_TRANSITIONS
            for exit_state, path in find_min_cost_paths(steps, entry_state).items()
        ]

    for batch in batches:
        transitions = [compute_transitions(roles.as_py()) for roles in batch["role"]]
        yield {
            "conv_id": batch["conv_id"],
            "part": batch["part"],
            "crossings": transitions,
        }


def _choose_states(batches: Batches, costs: EditCosts) -> Iterator[Columns]:
    for conversation in chain.from_iterable(batch.to_pylist() for batch in batches):
        steps = [
            {state: [] for state in ROLE_TRANSITIONS} for _ in conversation["crossings"]
        ]
        for choices, transitions in zip(steps, conversation["crossings"]):
            for transition in transitions:
                choices[transition["entry"]].append(
                    Edit(transition["cost"], transition["exit"])
                )
        path = find_min_cost_paths([*steps, choices_for(END, costs)], START)[END]
        boundary_states = [edit.role for edit in path[:-2]]
        yield {
            "conv_id": [conversation["conv_id"]] * len(steps),
            "part": range(len(steps)),
            "entry": [START, *boundary_states],
            "exit": [*boundary_states, END],
        }


def _repair_parts(
    batches: Batches, costs: EditCosts, template: Template
) -> Iterator[Columns]:
    for batch in batches:
        rows = []
        for part in batch.to_pylist():
            roles = part["role"] + [END] * (part["exit"] == END)
            steps = [choices_for(role, costs) for role in roles]
            edits = find_min_cost_paths(steps, part["entry"])[part["exit"]]
            rendered = _render(edits, part["text"], part["entry"], template)
            rows.append(rendered | _count_edits(edits, part["role"]))
        columns = {name: [row[name] for row in rows] for name in rows[0]}
        yield columns | {"conv_id": batch["conv_id"], "part": batch["part"]}


def _count_edits(edits: Sequence[Edit], roles: Sequence[str | None]) -> dict[str, int]:
    return {
        "cost": sum(edit.cost for edit in edits),
        "n_turns": len(roles),
        "n_merged": sum(edit.merged for edit in edits),
        "n_relabelled": sum(edit.role != role for edit, role in zip(edits, roles)),
        "n_inserted": sum(len(edit.inserted) for edit in edits),
    }


def _render(
    edits: Sequence[Edit], texts: Sequence[str], entry: str, template: Template
) -> dict:
    """Render one part with the chat template.

    A message is only closed by the next message or by ``END``, so it can span multiple parts.
    """
    rendered = StringIO(newline="")
    opened_roles = []
    spans = []
    for edit, text in zip(edits, [*texts, ""]):
        for role in () if edit.merged else (*edit.inserted, edit.role):
            if opened_roles or entry != START:
                rendered.write(template.closing)
            if role != END:
                rendered.write(template.opening.format(role=role))
                opened_roles.append(role)
        if edit.merged:
            rendered.write(template.joint)
        if edit.role == "assistant":
            spans.append((rendered.tell(), rendered.tell() + len(text)))
        rendered.write(text)
    return {
        "text": rendered.getvalue(),
        "roles": opened_roles,
        "assistant_spans": spans,
    }
