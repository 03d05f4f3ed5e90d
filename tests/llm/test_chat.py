"""Tests for conversation prefix deduplication and formatting. All turns defined here are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from kerbstone.llm import chat
from kerbstone.llm.chat import (
    ChatTemplate,
    format_conversations,
    deduplicate_conversations,
)
from kerbstone.llm.queries import format_chats
from tests.comparing import fetch_sql_rows, to_sorted_tuples
from tests.llm.plans import get_shuffled_columns


@pytest.fixture
def turns(cluttered):
    return lambda records: cluttered(
        "conv_id bigint, turn bigint, role string, text string", records
    )


def reference_format_conversations(conversations):
    """Drop conversations that are prefixes of longer ones and return (copy count, text) keyed by smallest ID."""
    copy_counts = Counter(conversations.values())
    prefixes = {
        messages[:length] for messages in copy_counts for length in range(len(messages))
    }
    min_ids = {
        messages: conv_id
        for conv_id, messages in sorted(conversations.items(), reverse=True)
    }
    return {
        conv_id: (
            copy_counts[messages],
            "".join(
                f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages
            ),
        )
        for messages, conv_id in min_ids.items()
        if messages not in prefixes
    }


def concatenate_parts(formatted_df):
    conversations = {}
    for row in sorted(formatted_df.collect()):
        conversations[row.conv_id] = (
            row.n_copies,
            conversations.get(row.conv_id, (0, ""))[1] + row.text,
        )
    return conversations


@pytest.mark.parametrize(
    ("turns_per_part", "limits"), [(3, None), (1024, None), (3, "nothing_is_small")]
)
def test_removes_duplicate_and_prefix_conversations(
    turns, request, monkeypatch, turns_per_part, limits
):
    if limits:
        request.getfixturevalue(limits)
    monkeypatch.setattr(chat, "TURNS_PER_PART", turns_per_part)
    rng = random.Random(0)
    turn_pool = [("user", "a"), ("assistant", "a"), ("user", "b")]
    conversations = {
        conv_id: tuple(rng.choices(turn_pool, [6, 1, 1], k=rng.randint(1, 7)))
        for conv_id in range(300)
    }
    records = [
        (conv_id, turn_number, *turn)
        for conv_id, messages in conversations.items()
        for turn_number, turn in zip(
            sorted(rng.sample(range(-2, 14), len(messages))), messages
        )
    ]
    turns_df = turns(rng.sample(records * 2, 2 * len(records)))
    expected = reference_format_conversations(conversations)
    assert concatenate_parts(format_conversations(turns_df)) == expected
    assert dict(deduplicate_conversations(turns_df).collect()) == {
        conv_id: entry[0] for conv_id, entry in expected.items()
    }


def test_formats_edge_case_turns_with_correct_spans(turns):
    long_text = "😀" * 100_000
    records = [
        (1, 0, "user", "hi"),
        (1, 0, "assistant", "<assistant:"),
        (1, None, None, None),
        (1, 2**40, "assistant", long_text),
        (2, 0, "unknown", ""),
        (None, 0, "user", "alone"),
    ]
    null_id_row, edge_case_row = to_sorted_tuples(
        format_conversations(turns(records), ChatTemplate("<", ":", ">"))
    )
    assert null_id_row == (None, 0, 1, 1, "<user:alone>", [])
    assert edge_case_row[:5] == (
        1,
        0,
        4,
        1,
        f"<unknown:><assistant:<assistant:><user:hi><assistant:{long_text}>",
    )
    assert [edge_case_row[4][start:end] for start, end in edge_case_row[5]] == [
        "<assistant:>",
        f"{long_text}>",
    ]


def test_deduplication_prefers_non_null_id(turns):
    assert to_sorted_tuples(
        deduplicate_conversations(turns([(None, 0, "user", "x"), (4, 1, "user", "x")]))
    ) == [(4, 2)]


def test_splits_long_conversation_into_fixed_size_parts_despite_duplicate_turn_numbers(
    spark,
):
    turns_df = spark.range(2500).selectExpr(
        "1L AS conv_id", "id % 2 AS turn", "'user' AS role", "string(id) AS text"
    )
    assert to_sorted_tuples(
        format_conversations(turns_df).select("part", "n_turns")
    ) == [(0, 1024), (1, 1024), (2, 452)]


def test_deduplicates_heavily_repeated_turn(turns):
    turns_df = turns([(1, 0, "user", "x")] * 3000 + [(2, 0, "user", "x")])
    assert to_sorted_tuples(
        format_conversations(turns_df).drop("text", "trained_spans")
    ) == [(1, 0, 1, 2)]


@pytest.mark.usefixtures("nothing_is_small")
def test_formatting_uses_single_shuffle(spark, small_dir):
    assert len(get_shuffled_columns(format_chats(spark, small_dir))) == 1


def test_empty_input_returns_no_conversations(turns):
    assert format_conversations(turns([])).isEmpty()


def test_job_matches_reference_without_python_udfs(spark, sample_dir, capsys):
    conversations = defaultdict(tuple)
    for conv_id, role, text in fetch_sql_rows(
        "SELECT conv_id, role, text FROM conversations ORDER BY turn", sample_dir
    ):
        conversations[conv_id] += ((role, text),)
    formatted_df = format_chats(spark, sample_dir)
    formatted_df.explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)
    assert concatenate_parts(formatted_df) == reference_format_conversations(
        conversations
    )
