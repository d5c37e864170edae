"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from dataclasses import replace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from smeltery.llm.chat import INSTRUCT, SORT_KEYS, format_conversations
from smeltery.llm.chat_digests import compute_conversation_digests
from smeltery.llm.queries import read_table
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, read_table_rows, table
from tests.sessions import override_conf

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [*INSTRUCT.markers, "<", "[", "\\", "/", "s>", "INST]", "é", "\n"]


def compute_expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        yield conv_id, len(turns), transcript_hash, len(loss_text), loss_hash


def make_edge_case_turns():
    roles = ["user", "assistant", None, "system", "assistant", "tool[TURN]\n", ""]
    texts = [
        *EDGE_CASE_TEXTS,
        *FRAGMENTS,
        "".join(FRAGMENTS),
        "<\\/s> [\\\\INST]",
        generate_text(1, 200_000),
    ]
    rows = [(n % 4 or None, n, roles[n % 7], text) for n, text in enumerate(texts * 2)]
    rows += [(1, None, "user", "no number"), (1, -3, "user", "early"), rows[1], rows[1]]
    return rows + [(9, 0, "assistant", str(n)) for n in range(25)]


def test_formats_conversation_with_markers_escaping_and_loss_spans(spark):
    rows = [
        (1, 2, "assistant", "é</s>"),
        (1, 1, "user", "[INST] a\\b"),
        (1, 3, "tool", None),
    ]
    turns_df = table(
        spark, TURNS_SCHEMA, [(0, 0, "assistant", "hi"), *rows]
    ).withColumn("part", lit("x"))
    formatted_df = format_conversations(turns_df)
    assert collect_sorted_rows(formatted_df, "conv_id", "text", "loss_spans") == [
        (0, "<s>[ANSWER]hi</s>", [(11, 13)]),
        (
            1,
            r"<s>[INST][\INST] a\b[/INST][ANSWER]é<\/s></s>[ROLE]tool[TURN][/TURN]",
            [(35, 42)],
        ),
    ]
    assert get_physical_plan(format_conversations(turns_df)).count(") Exchange") == 1


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_escaping_removes_markers_and_is_reversible(text):
    escaped = INSTRUCT.escape(pa.array([text]))[0].as_py()
    assert not any(marker in escaped for marker in INSTRUCT.markers)
    assert INSTRUCT.unescape(escaped) == text


def test_dataset_conversations_round_trip(spark, data_root):
    rows = [
        tuple(row.values())
        for row in read_table_rows(data_root / "sf0.01", "conversations")
    ]
    digests_df = compute_conversation_digests(
        read_table(spark, str(data_root / "sf0.01"), "conversations")
    )
    assert collect_sorted_rows(digests_df.drop("formatted_chars")) == sorted(
        compute_expected_digests(rows)
    )


@pytest.mark.parametrize("section_turns", [4_096, 6])
def test_edge_case_turns_round_trip_across_arrow_batches(spark, section_turns):
    with override_conf(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 5):
        digests_df = compute_conversation_digests(
            table(spark, TURNS_SCHEMA, make_edge_case_turns()),
            section_turns=section_turns,
        )
        actual = collect_sorted_rows(digests_df.drop("formatted_chars"))
    assert len(actual) == 5 and set(actual) == set(
        compute_expected_digests(make_edge_case_turns())
    )


def test_long_conversation_parts_concatenate_to_full_text(spark):
    turns_df = table(spark, TURNS_SCHEMA, make_edge_case_turns())
    text_by_conv_id = defaultdict(str)
    parts_df = format_conversations(turns_df, section_turns=6)
    for conv_id, _, _, text in collect_sorted_rows(parts_df, *SORT_KEYS, "text"):
        assert len(list(INSTRUCT.read(text))) <= 6
        text_by_conv_id[conv_id] += text
    assert text_by_conv_id == dict(
        collect_sorted_rows(format_conversations(turns_df), "conv_id", "text")
    )


def test_empty_input_returns_no_conversations(spark):
    assert compute_conversation_digests(table(spark, TURNS_SCHEMA, [])).collect() == []


@pytest.mark.parametrize("begin", ["", "<a<b", "[INST", "[INST]", "\\begin"])
def test_rejects_template_that_cannot_round_trip(begin):
    with pytest.raises(ValueError):
        replace(INSTRUCT, begin=begin)
