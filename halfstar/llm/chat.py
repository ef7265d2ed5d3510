"""Convert a chat service's event log into training texts with a loss mask.

The log has the columns ``conv_id, message_id, seq, kind, role, text``. ``seq`` orders the events of
a conversation and may be of any sortable type. An event's ``kind`` determines how it changes its
message:

    create       starts the message with a role and optional initial text
    delta        appends a streamed text fragment
    edit         replaces the text
    regenerate   discards the current response and starts a new one with this event's text
    delete       removes the message
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.frames import sanitize_text
from halfstar.llm.sharding import running_totals
from halfstar.operators.lookup import join_null_safe, keys_of
from halfstar.operators.relational import aggregate
from halfstar.sources.scratch import materialize

EVENT_KINDS = ("create", "edit", "regenerate", "delta", "delete")
MAX_PART_CHARS = 200_000

_SORT_COLUMNS = ["conv_id", "seq", "role", "text"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``start + role + separator + text + end``.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character
    of each marker or ``reserved`` string. This is reversible and stops text from injecting a turn.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    # Control strings from other common templates, which a tokenizer may treat as special tokens.
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    learned_role: str = "assistant"

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "control strings need two characters or more, and no backslash"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings, none of which may appear in escaped text."""
        return self.start, self.separator, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape control strings and backslashes in ``text``."""
        pattern = f"(?s)(?={'|'.join(map(re.escape, self.controls))}).|\\\\"
        return F.regexp_replace(text, pattern, "$0\\\\")

    def unescape(self, text: Column) -> Column:
        """Undo :meth:`escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """Replay the event log and return ``conv_id, seq, role, text`` for each remaining message.

    A message keeps the ``seq`` of its first event and its first non-empty role.

    Redelivered events are deduplicated. Ties on ``seq`` are broken by ``EVENT_KINDS`` order, then
    by text; a null ``seq`` sorts first. Null texts and roles are treated as empty strings, and null
    ids are valid grouping keys. Events with a null or unknown kind are ignored, as are extra
    columns.
    """
    kind_order = F.array_position(F.lit(list(EVENT_KINDS)), F.col("kind")).alias("step")
    event = F.struct("seq", kind_order, "kind", sanitize_text(), sanitize_text("role"))
    by_message = events.filter(F.col("kind").isin(*EVENT_KINDS)).groupBy(
        "conv_id", "message_id"
    )
    logs = by_message.agg(F.sort_array(F.collect_set(event)).alias("log"))
    # Any non-delta event resets the text, so only the events from the last reset onward matter.
    n_since_reset = (
        "int(array_position(reverse(transform(log, e -> e.kind != 'delta')), true))"
    )
    current_events = F.expr(
        f"if({n_since_reset} = 0, log, slice(log, -{n_since_reset}, size(log)))"
    )
    return (
        logs.withColumn("current", current_events)
        .filter("current[0].kind != 'delete'")
        .selectExpr(
            "conv_id",
            "log[0].seq AS seq",
            "nvl(get(array_remove(log.role, ''), 0), '') AS role",
            "array_join(current.text, '') AS text",
        )
    )


def render(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = MAX_PART_CHARS,
) -> DataFrame:
    """Render each conversation's messages in order, returning ``conv_id, part, text, loss_spans``.

    ``loss_spans`` holds the zero-based ``start`` and the ``length``, in code points, of each text
    from the template's ``learned_role``. A conversation longer than ``part_chars`` is split at turn
    boundaries into multiple rows with increasing ``part``.

    Ties on ``seq`` are broken by role, then text, and duplicate messages are preserved. Null texts
    and roles are treated as empty strings. Empty input returns an empty DataFrame, and extra
    columns are ignored.
    """
    return _format_conversations(messages, lambda df: df, template, part_chars)


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = MAX_PART_CHARS,
) -> DataFrame:
    """Apply :func:`fold_events` and then :func:`render`, sharing one shuffle by conversation."""
    return _format_conversations(events, fold_events, template, part_chars)


def parse(rendered: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Parse rendered rows, adding ``turns`` (an array of ``role, text``) and ``loss_text``.

    A null text or mask produces null, and an empty text produces no turns. Long texts are never
    truncated. All rows, including duplicates, and all columns are preserved, except that existing
    ``turns`` and ``loss_text`` columns are overwritten. Empty input returns an empty DataFrame.
    """

    def parse_turn(raw_turn: Column) -> Column:
        content = F.substr(raw_turn, F.lit(len(template.start) + 1))
        fields = F.split(content, re.escape(template.separator))
        role, text = (template.unescape(fields[i]) for i in (0, 1))
        return F.struct(role.alias("role"), text.alias("text"))

    def extract_span(span: Column) -> Column:
        return F.substring(
            "text", (span["start"] + 1).cast("int"), span["length"].cast("int")
        )

    raw_turns = F.array_remove(F.split("text", re.escape(template.end)), "")
    loss_text = template.unescape(
        F.array_join(F.transform("loss_spans", extract_span), "")
    )
    return rendered.withColumns(
        {"turns": F.transform(raw_turns, parse_turn), "loss_text": loss_text}
    )


def _format_conversations(
    df: DataFrame,
    fold: Callable[[DataFrame], DataFrame],
    template: ChatTemplate,
    part_chars: int,
) -> DataFrame:
    """Repartition by conversation, then fold, sort and render within each partition.

    A skewed conversation with too many rows for one task is instead folded per message, and its
    turn offsets are computed with a distributed prefix sum. Both paths produce the same rows.
    """
    key = F.xxhash64("conv_id")
    hot_keys = keys_of(df.select(key.alias("key")), "key").hot_keys
    is_hot = key.isin(*hot_keys)
    turns = _render_turns(fold(df.filter(~is_hot).repartition("conv_id")), template)
    conv_window = Window.partitionBy("conv_id").orderBy(*_SORT_COLUMNS)
    preceding_rows = conv_window.rowsBetween(Window.unboundedPreceding, -1)
    with_offsets = turns.withColumn(
        "offset", F.zeroifnull(F.sum("size").over(preceding_rows))
    )
    parts = _concat_turns_into_parts(with_offsets, template, part_chars)
    if not hot_keys:
        return parts
    turns = materialize(_render_turns(fold(df.filter(is_hot)), template), "turns")
    with_totals = running_totals(turns, _SORT_COLUMNS, F.col("size"))[0].select(
        "row.*", "size_before"
    )
    conv_starts = aggregate(with_totals, ["conv_id"], "min(size_before) AS origin")
    with_offsets = join_null_safe(
        with_totals, F.broadcast(conv_starts), ["conv_id"], "inner"
    )
    with_offsets = with_offsets.withColumn(
        "offset", F.col("size_before") - F.col("origin")
    )
    return parts.union(_concat_turns_into_parts(with_offsets, template, part_chars))


def _render_turns(messages: DataFrame, template: ChatTemplate) -> DataFrame:
    """Add each message's rendered ``turn``, its length ``size`` and its header length ``head``."""
    role, body = (template.escape(F.col(name)) for name in ("role", "text"))
    header = F.concat(F.lit(template.start), role, F.lit(template.separator))
    return (
        messages.select("conv_id", "seq", sanitize_text("role"), sanitize_text())
        .withColumns(
            {
                "turn": F.concat(header, body, F.lit(template.end)),
                "head": F.length(header),
            }
        )
        .withColumn("size", F.length("turn").cast("long"))
    )


def _concat_turns_into_parts(
    turns: DataFrame, template: ChatTemplate, part_chars: int
) -> DataFrame:
    """Bucket each conversation's turns into parts by ``offset`` and concatenate each part."""
    is_learned_role = F.col("role") == template.learned_role
    bucketed = turns.withColumns(
        {"part": F.expr(f"offset div {part_chars}"), "learned": is_learned_role}
    )
    sorted_turns_expr = (
        "sort_array(collect_list(struct(offset, size, head, learned, turn))) AS turns"
    )
    span_expr = f"""struct(t.offset - turns[0].offset + t.head AS start,
        t.size - t.head - {len(template.end)} AS length)"""
    return aggregate(bucketed, ["conv_id", "part"], sorted_turns_expr).selectExpr(
        "conv_id",
        "part",
        "array_join(turns.turn, '') AS text",
        f"transform(filter(turns, t -> t.learned), t -> {span_expr}) AS loss_spans",
    )
