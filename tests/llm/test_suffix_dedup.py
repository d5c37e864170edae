"""Tests for prefix-free parsing and substring deduplication against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm.batches import TextBuffer
from smeltery.llm.prefix_free import parse, suffix_order
from smeltery.llm.queries import repeated_passages
from smeltery.llm.suffix_dedup import remove_duplicate_substrings
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_table_rows,
    table,
)
from tests.sessions import override_broadcast_threshold


def brute_force_dedup(texts, min_length):
    """Yield the removed spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    substring_counts = Counter(
        text[i : i + min_length] for text in encoded for i in range(len(text))
    )
    for text in encoded:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - min_length + 1):
            if substring_counts[text[i : i + min_length]] > 1:
                removal_mask[i : i + min_length] = b"x" * min_length
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield spans, bytes(
            byte for byte, removed in zip(text, removal_mask) if not removed
        )


def make_overlapping_texts(min_length):
    """Generate duplicates, near-duplicates, shared passages near min_length, and periodic text."""
    rng = random.Random(min_length)
    passage = generate_text("passage", 120, "abcdefgh")
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * min_length,
        "b" * (min_length + 1),
        "\x00" * 900,
        "ab " * 4_000,
    ]
    for n in range(60):
        unique = generate_text(n, 80)
        shared = generate_text(f"pair {n // 2}", 99, "klmnop")[
            : min_length - 2 + n // 2 % 4
        ]
        offset = rng.randrange(len(passage))
        texts += [
            f"{unique[:n]}{'<>'[n % 2]}{shared}{'()'[n % 2]}{unique[n:]}",
            f"{generate_text(-n, n)}{passage[:offset]}É{passage[offset:]}{generate_text(n + 0.5, n % 7)}",
            "".join(
                f"{word} " * rng.randint(1, 70)
                for word in rng.sample(passage.split(), 3)
            ),
        ]
    return texts + rng.sample(texts, 15)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"\x00" * 5, b"\xff", b"ab", b"abcdefghi"]), max_size=30
        )
    ),
    st.integers(9, 30),
)
def test_suffix_order_matches_naive_sort(fragment_lists, depth):
    strings = [b"".join(fragments) for fragments in fragment_lists] + [b"z" * depth]
    texts = TextBuffer.of(pa.array(strings))
    parsed = parse(texts, depth)
    positions, matches_previous = suffix_order(parsed, np.flatnonzero(parsed.owned))
    actual = [texts.data[i : i + depth].tobytes() for i in positions]
    assert actual == sorted(
        s[i : i + depth] for s in strings for i in range(len(s) - depth + 1)
    )
    assert matches_previous.tolist() == [
        previous == current for previous, current in zip([None, *actual], actual)
    ]
    assert (parsed.end - parsed.start).max() <= depth


@pytest.mark.parametrize(
    "length, slice_suffixes, partitions, limit",
    [(200, 40_000, 1, 10 << 20), (200, 150, 40, -1), (25, 500, 7, 10 << 20)],
)
def test_removes_overlapping_duplicates_exactly(
    spark, length, slice_suffixes, partitions, limit
):
    texts = make_overlapping_texts(length)
    docs = make_documents(spark, texts).repartition(partitions, "doc_id")
    with override_broadcast_threshold(spark, limit):
        rows = sorted(
            remove_duplicate_substrings(
                docs, length, slice_suffixes=slice_suffixes
            ).collect()
        )
    actual = [([*map(tuple, row.removed_spans)], row.kept_bytes) for row in rows]
    assert actual == list(brute_force_dedup(texts, length))


def test_repeated_passages_match_brute_force(spark, data_root):
    docs = read_table_rows(data_root / "sf0.01", "documents")
    expected = []
    for doc, (spans, kept_bytes) in zip(
        docs, brute_force_dedup([doc["text"] for doc in docs], 200)
    ):
        size = len(doc["text"].encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc["doc_id"], size, size - len(kept_bytes), len(spans), digest)
        )
    assert collect_sorted_rows(
        repeated_passages(spark, str(data_root / "sf0.01"))
    ) == sorted(expected)


def test_handles_edge_case_ids_long_texts_split_utf8_and_extra_columns(spark):
    shared = "".join(map(str, range(200)))
    duplicate_text = generate_text(1, 60)
    long_text = generate_text(2, 500_000)
    rows = [
        (None, f"aé{shared}é", "x", "y"),
        (None, f"{long_text}©{shared}è", None, "y"),
        (7, duplicate_text, "x", "y"),
        (7, duplicate_text, "x", "y"),
        (7, generate_text(3, 60), "x", "y"),
        (8, None, "x", "y"),
    ]
    schema = "doc_id long, text string, `spans.x` string, KEPT_TEXT string"
    result = remove_duplicate_substrings(table(spark, schema, rows).repartition(3))
    assert result.columns[2:] == ["spans.x", "removed_spans", "kept_bytes", "kept_text"]
    assert collect_sorted_rows(result, "doc_id", "kept_text", "kept_bytes") == [
        (None, "a", b"a\xc3\xa9"),
        (None, long_text, long_text.encode() + b"\xc2\xa8"),
        (7, "", b""),
        (7, "", b""),
        (7, generate_text(3, 60), generate_text(3, 60).encode()),
        (8, "", b""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents(spark, [])).collect() == []
