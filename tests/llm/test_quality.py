"""Tests for text statistics against a Python reference, and boosted trees on held-out labels."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from smeltery.llm.batches import TextBuffer
from smeltery.llm.boosted_trees import fit_forest
from smeltery.llm.quality import score_quality, train_quality_model
from smeltery.llm.queries import document_quality, read_table
from smeltery.llm.text_statistics import COUNTS, text_statistics
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_table_rows,
    table,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
BASE_COUNT_COLUMNS = COUNTS[:5]
LABELS_SCHEMA = "doc_id long, quality int"


def compute_base_counts(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_expected_base_row(doc_id, text):
    counts = compute_base_counts(text)
    return doc_id, *counts, counts[0] < 50 or 100 * counts[4] > 50 * counts[0]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "é\n", "a", "\n", " \r", "#", "\x1c", " "]))
    )
)
def test_counts_match_python_reference(fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    counts = text_statistics(TextBuffer.of(pa.array(texts, pa.string())))
    assert list(zip(*(counts[name] for name in BASE_COUNT_COLUMNS))) == [
        *map(compute_base_counts, texts)
    ]


def test_document_quality_matches_reference_without_shuffle(spark, data_root):
    docs = read_table_rows(data_root / "sf0.01", "documents")
    result = document_quality(spark, str(data_root / "sf0.01"))
    expected = sorted(
        make_expected_base_row(doc["doc_id"], doc["text"]) for doc in docs
    )
    assert (
        collect_sorted_rows(result, "doc_id", *BASE_COUNT_COLUMNS, "base_failed")
        == expected
    )
    assert result.filter("kept AND base_failed").isEmpty()
    assert "Exchange" not in get_physical_plan(result)


def test_model_outperforms_base_rules_on_held_out_labels(spark, data_root):
    docs, labels = (
        read_table(spark, str(data_root / "sf0.1"), t) for t in ("documents", "labels")
    )
    model = train_quality_model(
        docs, labels.filter("doc_id % 2 = 0"), max_training_rows=1_000
    )
    scored = score_quality(docs.join(labels.filter("doc_id % 2 = 1"), "doc_id"), model)
    model_accuracy, baseline_accuracy = scored.selectExpr(
        "avg(int(kept = (quality = 1)))", "avg(int(base_failed = (quality = 0)))"
    ).first()
    assert model_accuracy > 0.93 and model_accuracy > baseline_accuracy + 0.03


def test_forest_respects_monotonic_constraints():
    rng = np.random.default_rng(0)
    features = rng.random((3_000, 3))
    effects = np.sin(9 * features) + features * [3, -3, 0]
    forest = fit_forest(
        features, (effects.sum(axis=1) > rng.normal(size=3_000)) * 1, [1, -1, 0]
    )
    deltas = []
    for feature in range(3):
        grid = np.repeat(features[:100, None], 50, axis=1)
        grid[:, :, feature] = np.linspace(0, 1, 50)
        deltas.append(
            np.diff(forest.probabilities(grid.reshape(-1, 3)).reshape(100, 50))
        )
    assert (
        deltas[0].min() >= 0 < deltas[0].max()
        and deltas[1].min() < 0 >= deltas[1].max()
    )
    assert deltas[2].min() < 0 < deltas[2].max()


def test_edge_cases_fall_back_to_base_rules_without_valid_labels(spark):
    half_repeated = f"{generate_text(1, 30)} {'ha ' * 30}"
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(2, 49),
        generate_text(2, 50),
        half_repeated,
        f"{half_repeated} ha",
    ]
    texts.append(generate_text(3, 150_000))
    docs = make_documents(spark, texts).withColumns(
        dict.fromkeys(["found", "good", "Kept"], lit("x"))
    )
    model = train_quality_model(
        docs, table(spark, LABELS_SCHEMA, [(None, 0), (1, None), (99, 0)])
    )
    result = score_quality(docs.union(docs), model)
    expected = [
        (*row, not row[-1], "x")
        for row in map(make_expected_base_row, range(len(texts)), texts)
    ]
    assert collect_sorted_rows(
        result, "doc_id", *BASE_COUNT_COLUMNS, "base_failed", "kept", "found"
    ) == sorted(expected * 2)
    assert score_quality(docs.limit(0), model).collect() == []


def test_training_uses_lowest_label_per_document(spark):
    docs = make_documents(spark, [generate_text(n, 60) for n in range(9)])
    model = train_quality_model(
        docs, table(spark, LABELS_SCHEMA, [(n // 3, n % 3) for n in range(27)])
    )
    assert set(
        collect_sorted_rows(score_quality(docs, model), "base_failed", "kept")
    ) == {(False, False)}
