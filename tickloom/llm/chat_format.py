"""Render conversations for chat training after a minimum-cost repair of their role sequence.

A valid conversation is an optional system turn followed by alternating user and assistant turns, ending
with the assistant. Dynamic programming over this state machine finds the cheapest repair that merges a turn
into the previous one, relabels it, or inserts empty turns. No text is dropped or reordered.

Very long conversations are split into parts, after an assistant response where possible. Each part is
repaired into a valid conversation on its own, so every output row is ready for training.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.frames import Columns, map_batches, stage
from tickloom.operators.relational import lookup_join
from tickloom.operators.timeline import Timeline, count_before, last_before

# A state is the previous turn's role, the start of a conversation (START), or the start of a later part (RESUMED).
START, SYSTEM, USER, ASSISTANT, RESUMED = range(5)
ROLE_NAMES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
NEXT_ROLES = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
    RESUMED: (USER,),
}
UNKNOWN = -1

_TURN_ORDER = ["number", "role", "digest"]

# Role names used by common chat export formats.
ROLE_ALIASES = {
    SYSTEM: ("system", "developer"),
    USER: ("user", "human", "prompter"),
    ASSISTANT: ("assistant", "gpt", "bot", "model"),
}


@dataclass(frozen=True)
class RepairCosts:
    merge: int = 2
    insert: int = 3
    relabel: int = 4
    # Cost of assigning a role to a turn whose role is null or unknown.
    name: int = 1


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template, ChatML by default. ``markers`` are the special tokens that must be escaped in turn text."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    merged_by: str = "\n\n"
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>")

    def escape(self, text: str) -> tuple[str, int]:
        """Insert a backslash after the first character of each marker. Return the new text and the marker count."""
        patterns = [
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in self.markers
            if marker in text
        ]
        return (
            re.subn("|".join(patterns), lambda match: match[0] + "\\", text)
            if patterns
            else (text, 0)
        )


class RepairStep(NamedTuple):
    """Repair of one turn: the empty turns ``inserted`` before it, its final ``role``, and whether it is ``merged``."""

    cost: int
    inserted: tuple[int, ...]
    role: int
    merged: bool


def _candidate_repair_steps(
    state: int, input_role: int, costs: RepairCosts
) -> Iterator[RepairStep]:
    def relabel_cost(role: int) -> int:
        return (
            0
            if role == input_role
            else costs.name if input_role == UNKNOWN else costs.relabel
        )

    for role in NEXT_ROLES[state]:
        yield RepairStep(relabel_cost(role), (), role, False)
        for next_role in NEXT_ROLES[role]:
            yield RepairStep(
                costs.insert + relabel_cost(next_role), (role,), next_role, False
            )
    if state in ROLE_NAMES:
        yield RepairStep(costs.merge + relabel_cost(state), (), state, True)


def _closing_roles(state: int) -> tuple[int, ...]:
    """Return the roles of the empty turns needed to complete a conversation from ``state``."""
    return {ASSISTANT: (), USER: (ASSISTANT,)}.get(state, (USER, ASSISTANT))


def find_min_cost_repair(
    roles: Sequence[int], initial_state: int, costs: RepairCosts
) -> tuple[int, list[RepairStep]]:
    """Return the cost and steps of the cheapest repair of ``roles``, starting from ``initial_state``.

    The cost includes any closing turns. Ties are broken deterministically.
    """
    best = {initial_state: (0, None)}
    for input_role in roles:
        next_best = {}
        for state, (cost, path) in sorted(best.items()):
            for step in _candidate_repair_steps(state, input_role, costs):
                if (
                    step.role not in next_best
                    or cost + step.cost < next_best[step.role][0]
                ):
                    next_best[step.role] = cost + step.cost, (step, path)
        best = next_best
    total_cost, final_state = min(
        (cost + costs.insert * len(_closing_roles(state)), state)
        for state, (cost, _) in best.items()
    )
    steps, path = [], best[final_state][1]
    while path:
        step, path = path
        steps.append(step)
    return total_cost, steps[::-1]


def _render(turns: list[dict], steps: list[RepairStep], template: ChatTemplate) -> dict:
    """Apply the repair steps to one part and return its rendered text, assistant spans and repair counts."""
    repaired: list[tuple[int, list[str]]] = []
    for turn, step in zip(turns, steps):
        repaired += [(role, []) for role in step.inserted]
        if not step.merged:
            repaired.append((step.role, []))
        repaired[-1][1].append(turn["text"])
    repaired += [(role, []) for role in _closing_roles(steps[-1].role)]

    segments, spans, offset, n_escaped = [], [], 0, 0
    for role, texts in repaired:
        opening = template.opening.format(role=ROLE_NAMES[role])
        body, n_markers = template.escape(template.merged_by.join(texts))
        start = offset + len(opening)
        if role == ASSISTANT and any(texts):
            spans.append(
                {
                    "start": start,
                    "end": start + len(body) + len(template.closing.rstrip()),
                }
            )
        segments += opening, body, template.closing
        offset = start + len(body) + len(template.closing)
        n_escaped = n_escaped + n_markers
    return {
        "text": "".join(segments),
        "assistant_spans": spans,
        "n_turns": len(turns),
        "n_merged": sum(step.merged for step in steps),
        "n_relabelled": sum(
            step.role != turn["role"] for turn, step in zip(turns, steps)
        ),
        "n_inserted": sum(not texts for _, texts in repaired),
        "n_escaped": n_escaped,
    }


def _assign_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add a ``part`` column. Only turns of long conversations are ranked, with the text column dropped first."""
    long_conv_ids = stage(
        turns.groupBy("conv_id")
        .count()
        .where(F.col("count") > part_turns)
        .select("conv_id")
    )
    long_conv_turns = lookup_join(turns, long_conv_ids, ["conv_id"], "left_semi")
    turn_key = ["conv_id", *_TURN_ORDER]
    timeline = Timeline.of(
        stage(long_conv_turns.select(turn_key).distinct()), ["conv_id"], _TURN_ORDER
    )
    ranked = timeline.scan(rank=count_before(), role_before=last_before("role")).rows

    rank = F.col("rank")
    block = F.floor(F.col("rank") / part_turns)
    follows_assistant = (F.col("role") == USER) & (F.col("role_before") == ASSISTANT)
    split_rank = F.min(F.when(follows_assistant, rank)).over(
        Window.partitionBy("conv_id", block)
    )
    parts = stage(
        ranked.select(
            *turn_key,
            F.when((block > 0) & (rank < split_rank), block - 1)
            .otherwise(block)
            .alias("part"),
        )
    )
    short_conv_turns = lookup_join(
        turns, long_conv_ids, ["conv_id"], "left_anti"
    ).withColumn("part", F.lit(0).cast("long"))
    return short_conv_turns.unionByName(lookup_join(long_conv_turns, parts, turn_key))


def format_chats(
    turns: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1024,
) -> DataFrame:
    """Repair and render ``turns`` (conv_id, turn, role, text), returning one row per conversation and ``part``.

    Most conversations produce a single row. Longer ones are divided into blocks of ``part_turns`` turns,
    regardless of gaps in the turn numbers. Each block after the first starts a new part at its first user turn
    that follows an assistant turn, or at its first turn if there is none. A part therefore has fewer than
    ``2 * part_turns`` turns, and splitting a valid conversation adds no repair cost. Concatenating the parts'
    ``text`` in order also gives a valid conversation.

    ``assistant_spans`` (start and end offsets in code points) are the spans to train on: each response plus its
    closing marker, so that the model learns to stop. Empty responses have no span. Markers in turn text are
    escaped to prevent turn injection. The output also includes ``n_turns``, ``n_merged``, ``n_relabelled``,
    ``n_inserted``, ``n_escaped`` and the repair ``cost``.

    Roles are trimmed and matched case-insensitively; null or unknown roles are assigned the best-fitting role.
    Null text is treated as empty, and long text is never truncated. Duplicate rows count once. Turns with the
    same number are ordered by role and text hash, and null turn numbers sort last. Rows with a null ``conv_id``
    are dropped. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    normalized_role = F.lower(F.trim("role"))
    role = F.coalesce(
        *(
            F.when(normalized_role.isin(*aliases), role)
            for role, aliases in ROLE_ALIASES.items()
        ),
        F.lit(UNKNOWN),
    )
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    text = F.coalesce("text", F.lit(""))
    cleaned = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", turn_number, role, F.xxhash64(text), text
    )
    with_parts = _assign_parts(
        cleaned.toDF("conv_id", *_TURN_ORDER, "text"), part_turns
    )
    sorted_turns = F.sort_array(F.collect_set(F.struct(*_TURN_ORDER, "text")))

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        cached_repair = lru_cache(maxsize=4096)(
            lambda roles, state: find_min_cost_repair(roles, state, costs)
        )
        for batch in batches:
            rows = []
            for part in batch.to_pylist():
                cost, steps = cached_repair(
                    tuple(turn["role"] for turn in part["turns"]),
                    RESUMED if part["part"] else START,
                )
                rendered = _render(part["turns"], steps, template)
                rows.append(
                    {
                        "conv_id": part["conv_id"],
                        "part": part["part"],
                        "cost": cost,
                        **rendered,
                    }
                )
            if rows:
                yield {name: [row[name] for row in rows] for name in rows[0]}

    schema = (
        f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, part long, text string, "
        "assistant_spans array<struct<start: long, end: long>>, "
        "n_turns long, n_merged long, n_relabelled long, n_inserted long, n_escaped long, cost long"
    )
    return map_batches(
        with_parts.groupBy("conv_id", "part").agg(sorted_turns.alias("turns")),
        schema,
        render_batches,
    )
