"""Render conversations as training text after a minimum-cost repair of their role sequence.

Long conversations are split into parts, each with a state-to-state cost matrix. The matrices are
combined by tree reduction, and the entry and exit states of the globally optimal repair are then
propagated back to each part. The repair is therefore exact, and no task holds more than one part.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    isnull,
    lit,
    lower,
    sort_array,
    struct,
    trim,
    when,
)

from tallyhouse.llm.documents import coalesce_empty
from tallyhouse.llm.role_repair import (
    ASSISTANT,
    START,
    SYSTEM,
    TOOL,
    USER,
    RoleRepair,
    compose_step_costs,
)
from tallyhouse.llm.workers import Record, map_records, get_column_type
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import running
from tallyhouse.operators.scratch import ScratchDir

# Role aliases used by common chat datasets.
_ROLE_ALIASES = {
    SYSTEM: ("system", "developer"),
    USER: ("user", "human", "prompter"),
    ASSISTANT: ("assistant", "bot", "gpt", "model"),
    TOOL: ("tool", "function"),
}
_RENDERED_SCHEMA = (
    "part long, text string, roles array<string>, "
    "assistant_spans array<struct<start: long, end: long>>, "
    "n_turns int, merges int, relabels int, insertions int, cost double"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: `opening`, role, newline, text and `closing`. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>\n"
    between_merged: str = "\n\n"

    def defused(self, text: str) -> str:
        """Escape template delimiters in `text` by inserting a space, to prevent turn injection."""
        patterns = (
            re.escape(token.strip())
            for token in (self.opening, self.closing)
            if token.strip()
        )
        return re.sub(
            "|".join(patterns) or "(?!)",
            lambda match: f"{match[0][0]} {match[0][1:]}",
            text,
        )


def format_conversations(
    turns: DataFrame,
    repair: RoleRepair = RoleRepair(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 512,
) -> DataFrame:
    """Repair and render conversations from rows of `conv_id`, `turn`, `role` and `text`.

    Returns one row per `conv_id` and `part`. A conversation of up to `part_turns` turns has a
    single part, numbered 0; concatenating the parts in order gives the full conversation. Each row
    has the `text`, the `roles` of the turns it opens, the `assistant_spans` to train on (code point
    offsets, end exclusive), and the repair counts and `cost`. Inserted turns are not trained on.

    Ties on `turn` are broken by role and text, and a null `turn` sorts last. Null or unknown roles
    are relabelled. Null text is treated as empty, and text is never truncated. Duplicate rows are
    kept as separate turns. Rows with a null `conv_id` form one conversation. Other columns are
    ignored, and empty input produces empty output.
    """
    if part_turns < 2:
        raise ValueError("a part must hold at least two turns")
    input_role = lower(trim("role"))
    role_cases = (
        when(input_role.isin(*aliases), role) for role, aliases in _ROLE_ALIASES.items()
    )
    role = coalesce(*role_cases).alias("role")
    turn = struct(
        isnull("turn").alias("is_last"),
        "turn",
        role,
        coalesce_empty("text").alias("text"),
    )
    # Wrap the id in a struct to make the join key null-safe.
    keyed_df = turns.select(struct("conv_id").alias("conversation"), turn.alias("turn"))
    scratch = ScratchDir(turns.sparkSession)
    turn_counts = (
        keyed_df.groupBy("conversation").count().filter(col("count") > part_turns)
    )
    long_conversations, max_turns = scratch.store_measured(turn_counts, F.max("count"))

    short_df = (
        lookup_join(keyed_df, long_conversations, ["conversation"], "left_anti")
        if max_turns
        else keyed_df
    )
    parts = _with_default_states(
        _group_by_part(short_df.withColumn("part", lit(0).cast("long")), "turn")
    )
    if max_turns:
        long_df = lookup_join(
            keyed_df, long_conversations, ["conversation"], "left_semi"
        )
        numbered_df = running(long_df, ["conversation"], ["turn"], {"position": lit(1)})
        long_parts = numbered_df.withColumn(
            "part", expr(f"(position - 1) div {part_turns}")
        )
        long_parts = scratch.store(_group_by_part(long_parts, "turn"))
        roles = long_parts.withColumn("members", col("members.role"))
        part_costs = _with_costs(roles, repair.costs, scratch)
        states = _resolve_boundary_states(
            part_costs, ceil(max_turns / part_turns), repair, part_turns, scratch
        )
        parts = parts.unionByName(long_parts.join(states, ["conversation", "part"]))
    render = partial(_render_parts, repair, template)
    return map_records(
        parts,
        render,
        f"conv_id {get_column_type(turns, 'conv_id')}, {_RENDERED_SCHEMA}",
    )


def _group_by_part(df: DataFrame, member_column: str) -> DataFrame:
    members = sort_array(collect_list(member_column)).alias("members")
    return df.groupBy("conversation", "part").agg(members)


def _with_default_states(parts: DataFrame) -> DataFrame:
    return parts.withColumns({"entry": lit(START), "exit": lit(None).cast("string")})


def _with_costs(parts: DataFrame, cost_fn: Callable, scratch: ScratchDir) -> DataFrame:
    """Replace each part's `members` with its state-to-state `costs` matrix."""

    def add_costs(records: Iterator[Record]) -> Iterator[Record]:
        return (part | {"costs": cost_fn(part["members"]).tolist()} for part in records)

    schema = f"conversation {get_column_type(parts, 'conversation')}, part long, costs array<array<double>>"
    return scratch.store(map_records(parts, add_costs, schema))


def _resolve_boundary_states(
    part_costs: DataFrame,
    max_parts: int,
    repair: RoleRepair,
    fan_in: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Resolve each part's `entry` and `exit` states by recursing on groups of `fan_in` parts."""
    if max_parts == 1:
        return _with_default_states(part_costs.drop("costs"))
    members = part_costs.selectExpr(
        "conversation", f"part div {fan_in} AS part", "struct(part, costs) AS member"
    )
    groups = scratch.store(_group_by_part(members, "member"))
    group_costs = _with_costs(
        groups, lambda members: compose_step_costs(_steps(members)), scratch
    )
    group_states = _resolve_boundary_states(
        group_costs, ceil(max_parts / fan_in), repair, fan_in, scratch
    )
    schema = f"conversation {get_column_type(part_costs, 'conversation')}, part long, entry string, exit string"
    groups_with_states = groups.join(group_states, ["conversation", "part"])
    return map_records(groups_with_states, partial(_propagate_states, repair), schema)


def _steps(members: list[Record]) -> list[np.ndarray]:
    return [np.array(member["costs"]) for member in members]


def _propagate_states(repair: RoleRepair, groups: Iterator[Record]) -> Iterator[Record]:
    for group in groups:
        path = repair.cheapest_path(
            _steps(group["members"]), group["entry"], group["exit"]
        )
        for member, (entry, exit) in zip(
            group["members"], pairwise([*path[:-1], group["exit"]])
        ):
            yield group | {"part": member["part"], "entry": entry, "exit": exit}


def _render_parts(
    repair: RoleRepair, template: ChatTemplate, parts: Iterator[Record]
) -> Iterator[Record]:
    for part in parts:
        turns, buffer = part["members"], _RenderBuffer(template, part["entry"])
        moves = repair.moves(
            [turn["role"] for turn in turns], part["entry"], part["exit"]
        )
        for turn, move in zip(turns, moves):
            buffer.insert(move.inserted)
            buffer.say(move.role, template.defused(turn["text"]), move.merged)
        trailing_roles = ()
        if part["exit"] is None:
            trailing_roles = repair.ending(moves[-1].role)
            buffer.insert(trailing_roles)
            buffer.close()
        yield part["conversation"] | {
            "part": part["part"],
            "text": "".join(buffer.fragments),
            "roles": buffer.roles,
            "assistant_spans": buffer.spans,
            "n_turns": len(turns),
            "merges": sum(move.merged for move in moves),
            "relabels": sum(move.relabelled for move in moves),
            "insertions": sum(len(move.inserted) for move in moves)
            + len(trailing_roles),
            "cost": sum(move.cost for move in moves)
            + repair.insert_cost * len(trailing_roles),
        }


class _RenderBuffer:
    """Buffer for rendered text. A turn stays open until the next one starts, to allow merges."""

    def __init__(self, template: ChatTemplate, entry: str) -> None:
        self.fragments: list[str] = []
        self.roles: list[str] = []
        self.spans: list[dict[str, int]] = []
        self._template, self._length = template, 0
        self._is_open = entry != START
        self._is_trained = entry == ASSISTANT

    def insert(self, roles: tuple[str, ...]) -> None:
        for role in roles:
            self.close()
            self._write(f"{self._template.opening}{role}\n")
            self.roles.append(role)
            self._is_open = True

    def say(self, role: str, text: str, merged: bool) -> None:
        if merged:
            self._write(self._template.between_merged)
        else:
            self.insert((role,))
        self._is_trained = role == ASSISTANT
        self._write(text)

    def close(self) -> None:
        if self._is_open:
            self._write(self._template.closing)
        self._is_open = self._is_trained = False

    def _write(self, text: str) -> None:
        start, self._length = self._length, self._length + len(text)
        self.fragments.append(text)
        if self._is_trained:
            if self.spans and self.spans[-1]["end"] == start:
                start = self.spans.pop()["start"]
            self.spans.append({"start": start, "end": self._length})
