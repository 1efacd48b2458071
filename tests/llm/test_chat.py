"""Tests for splitting chats into windows under a token budget. All turns are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerframe.llm import chat
from ledgerframe.sources.database import create_literal_table
from tests.llm.corpus import with_extra_columns

SCHEMA = "conv_id long, turn long, role string, text string"
EDGE_CASE_FRAGMENTS = st.lists(
    st.sampled_from(["<", "|", "\\", ">", "\n", "%0A", "é", *"ab", chat.TURN_END])
)


def collect_windows(spark, rows, budget) -> dict[int | None, list]:
    def count_words(texts):
        return [len(text.split()) for text in texts]

    turns = with_extra_columns(
        create_literal_table(spark, rows, SCHEMA), "section", "conv", "opens"
    )
    windows = defaultdict(list)
    window_rows = chat.build_training_windows(turns, count_words, budget).collect()
    for window in sorted(window_rows, key=lambda row: (row.section, row.window_no)):
        windows[window.conv_id].append(window)
    return windows


def masked(window) -> list[str]:
    return [chat.unescape(window.text[start:end]) for start, end in window.loss_spans]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(EDGE_CASE_FRAGMENTS.map("".join), EDGE_CASE_FRAGMENTS.map("".join)),
        max_size=4,
    )
)
def test_role_and_text_cannot_inject_turn_delimiters(turns):
    formatted = "".join(chat.format_turn(*turn) for turn in turns)

    assert chat.parse_turns(formatted) == turns
    assert formatted.count("<|") == 2 * len(turns)


def test_windows_keep_system_turn_and_exclude_repeated_history_from_loss(spark):
    turns = [("system", "s"), ("user", "u1"), ("assistant", "a1"), ("user", "u2")]
    turns += [("assistant", "a2"), ("user", "very " * 9 + "long"), ("assistant", "a3")]
    rows = [(1, turn_no, *turn) for turn_no, turn in enumerate(turns)]

    windows = collect_windows(
        spark, rows, chat.WindowBudget(max_tokens=8, history_turns=2)
    )[1]

    texts = [
        [text[:4] for _role, text in chat.parse_turns(window.text)]
        for window in windows
    ]
    assert texts == [
        ["s", "u1", "a1", "u2"],
        ["s", "a1", "u2", "a2"],
        ["s", "very"],
        ["s", "a3"],
    ]
    assert list(map(masked, windows)) == [["a1"], ["a2"], [], ["a3"]]
    assert [window.repeated_turns for window in windows] == [0, 3, 1, 1]
    assert [window.over_budget for window in windows] == [False, False, True, False]


@pytest.mark.parametrize("section_turns", [7, 10_000])
def test_windows_cover_each_turn_and_loss_target_exactly_once(spark, section_turns):
    rng = random.Random(7)
    rows = [(0, 6, "system", "be brief"), (2, 0, "system", "alone")]
    for conv_id, turn_numbers in [
        (0, range(7, 5000)),
        (1, range(-3, 40, 2)),
        (None, range(3)),
    ]:
        for turn_no in turn_numbers:
            text = f"{turn_no} <|im_end|>" + " word" * rng.randrange(8)
            rows.append((conv_id, turn_no, rng.choice(["user", "assistant"]), text))
    rows += [
        (1, None, "assistant", "late"),
        (1, 5, None, None),
        (3, None, "assistant", ""),
    ] * 2
    rows += [
        (1, 14, "system", "midway"),
        (4, 2**63 - 1, "assistant", "long " * 100_000),
    ]
    budget = chat.WindowBudget(
        max_tokens=40, history_turns=2, section_turns=section_turns
    )

    windows = collect_windows(spark, rows, budget)

    assert windows.keys() == {0, 1, 2, 3, 4, None}
    for conv_id, conv_windows in windows.items():
        normalized = [
            (n is None, n or 0, r or "", t or "") for c, n, r, t in rows if c == conv_id
        ]
        turns = [turn[2:] for turn in sorted(normalized)]
        new_turns = [
            turn
            for w in conv_windows
            for turn in chat.parse_turns(w.text)[w.repeated_turns :]
        ]
        assert new_turns == turns
        assert sum(map(masked, conv_windows), []) == [
            text for role, text in turns if role == "assistant"
        ]
        assert all(
            window.n_tokens == len(window.text.split()) for window in conv_windows
        )
        assert all((window.n_tokens > 40) == (conv_id == 4) for window in conv_windows)
    assert {chat.parse_turns(window.text)[0] for window in windows[0]} == {
        ("system", "be brief")
    }
    assert {window.repeated_turns for window in windows[0][2:]} == {3}
    sections = {window.section for window in windows[0]}
    assert len(sections) == windows[0][0].n_sections == -(-5000 // section_turns)


def test_empty_table_has_no_windows(spark):
    assert collect_windows(spark, [], chat.WindowBudget()) == {}
