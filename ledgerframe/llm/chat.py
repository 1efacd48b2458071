"""Format conversations as training windows within a token budget.

Spans of whole turns are selected using prefix sums of their token counts. Every window after the
first repeats the system turn and a limited history. Repeated turns are context only, so each
assistant message is included in the loss mask exactly once.

The turn template is ``<|im_start|>role\\ntext<|im_end|>\\n``. Text is escaped by inserting a
backslash between ``<`` and ``|``, which prevents control token injection and is reversible.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby
from operator import attrgetter
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    count,
    greatest,
    lit,
    make_valid_utf8,
    struct,
    try_add,
    when,
)

from ledgerframe.llm.batches import chunks, map_rows
from ledgerframe.llm.text import whole_text
from ledgerframe.operators.keyed import repartition_by_key
from ledgerframe.sources.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SYSTEM, ASSISTANT = "system", "assistant"

_WINDOW_SCHEMA = """
    conv_id long, section long, n_sections long, window_no int, text string, n_tokens long,
    n_turns int, repeated_turns int, loss_spans array<struct<start:int,end:int>>,
    over_budget boolean"""
_LAST_SECTION = 2**63 - 1
_TURN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class WindowBudget:
    """Limits on window size and on the history repeated in the next window."""

    max_tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    # Conversations are partitioned across tasks in sections of this many turn numbers.
    section_turns: int = 1024


class _Turn(NamedTuple):
    section: tuple
    is_context: bool
    opens: bool
    role: str
    markup: str
    tokens: int


def escape(text: str) -> str:
    """Insert one extra backslash into every ``<|``, ``<\\|``, ``<\\\\|`` and so on."""
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def format_turn(role: str, text: str) -> str:
    """Apply the chat template to one turn, percent-encoding special characters in the role."""
    return f"{TURN_START}{quote(role)}\n{escape(text)}{TURN_END}\n"


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted window into one (role, text) pair per turn."""
    turns = (
        turn.removesuffix(f"{TURN_END}\n") for turn in formatted.split(TURN_START)[1:]
    )
    parts = (turn.partition("\n") for turn in turns)
    return [(unquote(role), unescape(text)) for role, _separator, text in parts]


def build_training_windows(
    turns: DataFrame,
    count_tokens: Callable[[list[str]], Sequence[int]],
    budget: WindowBudget = WindowBudget(),
) -> DataFrame:
    """Build each conversation's training windows, numbered by (``section``, ``window_no``).

    Only ``conv_id``, ``turn``, ``role`` and ``text`` are read from ``turns``. ``count_tokens`` is
    called on formatted turns. A window's first ``repeated_turns`` turns are context, and
    ``loss_spans`` are the code-point ranges of the remaining assistant messages in its ``text``.
    A section's windows are contiguous and ordered; most conversations have a single section.

    Nothing is truncated: a turn that does not fit alongside the system turn gets its own window,
    flagged ``over_budget``. Null roles and texts become empty strings, null ids form one
    conversation, and null turn numbers sort last. Ties are broken by role and text, and duplicate
    rows are preserved. Empty input produces no windows.
    """
    if budget.section_turns < max(budget.history_turns, 1):
        raise ValueError("a section must be at least as long as the history")
    cleaned = turns.select(
        col("conv_id").cast("long"),
        col("turn").cast("long"),
        *(make_valid_utf8(whole_text(name)).alias(name) for name in ("role", "text")),
    )
    partitioned = repartition_by_key(
        _with_context(cleaned, budget), "conv_id", "section"
    )
    ordered = partitioned.sortWithinPartitions(
        "conv_id", "section", asc_nulls_last("turn"), "role", "text"
    ).select("conv_id", "section", "n_sections", "is_context", "opens", "role", "text")
    return map_rows(
        ordered, partial(_format_sections, count_tokens, budget), _WINDOW_SCHEMA
    )


def _section_index(turn: Column, budget: WindowBudget) -> Column:
    index = call_function("div", greatest(turn, lit(0)), lit(budget.section_turns))
    return when(turn.isNull(), _LAST_SECTION).otherwise(index)


def _with_context(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each turn a ``section`` and copy context turns into a conversation's later sections.

    The context is the turns numbered just before the section, plus the opening system turn, which
    is flagged by ``opens``. In the first section, every turn is flagged as a possible opening turn.
    """
    sectioned = turns.withColumn("section", _section_index(col("turn"), budget))
    section_keys = sectioned.select(
        struct("conv_id").alias("conv"), "section"
    ).distinct()
    section_stats = section_keys.groupBy("conv").agg(
        F.min("section").alias("first"), count("*").alias("n_sections")
    )
    multi_section = materialize(
        section_keys.join(section_stats.where("n_sections > 1"), "conv")
    )
    if not multi_section.rows:
        return sectioned.selectExpr(
            "*", "1L AS n_sections", "false AS is_context", "true AS opens"
        )

    columns = sectioned.columns
    turn_struct = struct(turns.columns)
    sectioned = sectioned.withColumn("conv", struct("conv_id"))
    originals = sectioned.join(
        multi_section.for_join(), ["conv", "section"], "left"
    ).selectExpr(
        *columns,
        "coalesce(n_sections, 1) AS n_sections",
        "false AS is_context",
        "first IS NULL OR first = section AS opens",
    )
    candidates = sectioned.dropna(subset="turn").join(
        multi_section.for_join(), "conv", "left_semi"
    )
    first_turns = candidates.groupBy("conv").agg(F.min(turn_struct).alias("opening"))
    later_sections = materialize(
        multi_section.frame.where("section > first").join(first_turns, "conv")
    )
    system_turns = later_sections.frame.select("*", "opening.*").where(
        col("role") == SYSTEM
    )

    target_section = _section_index(try_add("turn", lit(budget.history_turns)), budget)
    history = (
        sectioned.where(target_section > col("section"))
        .withColumn("section", target_section)
        .join(later_sections.for_join(), ["conv", "section"])
        .where((turn_struct != col("opening")) | (col("role") != SYSTEM))
    )
    return originals.union(
        history.selectExpr(*columns, "n_sections", "true", "false")
    ).union(system_turns.selectExpr(*columns, "n_sections", "true", "true"))


def _format_sections(
    count_tokens: Callable[[list[str]], Sequence[int]],
    budget: WindowBudget,
    rows: Iterator[tuple],
) -> Iterator[tuple]:
    """Stream sorted rows into windows, keeping a bounded number of turns in memory."""
    for section, group in groupby(
        _count_turn_tokens(count_tokens, rows), attrgetter("section")
    ):
        system, history, window_no = [], [], 0
        for turns in chunks(group, _TURN_BATCH_SIZE):
            if (
                window_no == 0
                and not system
                and turns[0].opens
                and turns[0].role == SYSTEM
            ):
                system = [turns.pop(0)]
            for span in _split_into_spans(
                history + turns, sum(turn.tokens for turn in system), budget
            ):
                yield *section, window_no, *_build_window(system + span, budget)
                system, window_no = _as_context(system), window_no + 1
            history = _as_context(turns[max(len(turns) - budget.history_turns, 0) :])


def _count_turn_tokens(
    count_tokens: Callable[[list[str]], Sequence[int]], rows: Iterator[tuple]
) -> Iterator[_Turn]:
    for batch in chunks(rows, _TURN_BATCH_SIZE):
        formatted = [format_turn(role, text) for *_metadata, role, text in batch]
        for row, markup, n_tokens in zip(
            batch, formatted, count_tokens(formatted), strict=True
        ):
            *section, is_context, opens, role, _text = row
            yield _Turn(tuple(section), is_context, opens, role, markup, n_tokens)


def _as_context(turns: Iterable[_Turn]) -> list[_Turn]:
    return [turn._replace(is_context=True) for turn in turns]


def _split_into_spans(
    turns: list[_Turn], reserved_tokens: int, budget: WindowBudget
) -> Iterator[list[_Turn]]:
    """Yield spans that cover each new turn once, each prefixed with as much history as fits."""
    offsets = [0, *accumulate(turn.tokens for turn in turns)]
    capacity = budget.max_tokens - reserved_tokens
    cursor = sum(turn.is_context for turn in turns)
    if not turns:
        yield []
    while cursor < len(turns):
        min_offset = max(
            offsets[cursor + 1] - capacity, offsets[cursor] - budget.history_tokens
        )
        start = min(
            max(bisect_left(offsets, min_offset), cursor - budget.history_turns), cursor
        )
        stop = max(bisect_right(offsets, offsets[start] + capacity) - 1, cursor + 1)
        yield _as_context(turns[start:cursor]) + turns[cursor:stop]
        cursor = stop


def _build_window(turns: list[_Turn], budget: WindowBudget) -> tuple:
    starts = accumulate((len(turn.markup) for turn in turns), initial=0)
    loss_spans = [
        (
            start + turn.markup.index("\n") + 1,
            start + len(turn.markup) - len(TURN_END) - 1,
        )
        for turn, start in zip(turns, starts)
        if turn.role == ASSISTANT and not turn.is_context
    ]
    text = "".join(turn.markup for turn in turns)
    n_tokens = sum(turn.tokens for turn in turns)
    repeated_turns = sum(turn.is_context for turn in turns)
    return (
        text,
        n_tokens,
        len(turns),
        repeated_turns,
        loss_spans,
        n_tokens > budget.max_tokens,
    )
