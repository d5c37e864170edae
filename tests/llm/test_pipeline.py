"""Tests for the corpus pipeline, using a synthetic corpus with a known case for each stage."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from smeltery.scratch import materialize
from tests.llm.corpus import generate_text, table

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, copies string"
)
SOURCES = [None, "a", "b"]
ALPHABETS = {"xx": "abcdefgh", "yy": "mnopqrsé"}
CLEAN_TEXTS = {
    n: generate_text(n, 100 + 7 * n, ALPHABETS["xx" if n % 2 else "yy"])
    for n in range(60)
}
LONG = generate_text("long", 4_000, "abcdefgh")
PASSAGE = f"[{generate_text('passage', 60, 'abcdefgh')}]"
UNIQUE_TEXTS = [
    generate_text(f"own {n}", 200, "abcdefgh") + suffix for n, suffix in enumerate(".!")
]
INJECTED_TEXTS = {
    100: None,
    101: "12 345",
    102: LONG,
    103: f"{LONG} bad",
    104: CLEAN_TEXTS[1],
    105: UNIQUE_TEXTS[0] + PASSAGE,
    106: UNIQUE_TEXTS[1] + PASSAGE,
    107: PASSAGE,
}


@pytest.fixture(scope="module")
def outputs(spark):
    """Return the output rows of each stage, keyed by stage name."""
    rows = [
        (
            n,
            text,
            "yy" if "é" in (text or "") else "xx",
            SOURCES[n % 3],
            len(text or ""),
            "x",
        )
        for n, text in (CLEAN_TEXTS | INJECTED_TEXTS).items()
    ]
    docs = table(spark, SCHEMA, [*rows, rows[0]])
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_docs = docs
        docs = materialize(stage(spark, docs, "unused"))
        assert name == "packing" or docs.dtypes == input_docs.dtypes
        results[name] = docs.collect()
    return results


def ids(rows):
    return sorted(row.doc_id for row in rows)


def test_drops_texts_with_no_detected_language(outputs):
    assert ids(outputs["language_id"]) == [0, *CLEAN_TEXTS, *range(102, 108)]


def test_keeps_one_document_per_near_duplicate_group(outputs):
    assert ids(outputs["simhash_near_dedup"]) == [*CLEAN_TEXTS, 102, 105, 106, 107]


def test_removes_duplicate_passage_and_preserves_clean_texts(outputs):
    rows = outputs["suffix_array_dedup"]
    assert {row.doc_id: row.text for row in rows} == CLEAN_TEXTS | {
        102: LONG,
        105: UNIQUE_TEXTS[0],
        106: UNIQUE_TEXTS[1],
    }
    assert all(row.n_chars == len(row.text) and row.copies == "x" for row in rows)


def test_applies_source_weights_and_packs_all_mixed_documents(outputs):
    word_counts = Counter()
    for row in outputs["source_mixing"]:
        word_counts[row.source] += len(row.text.split())
        assert row.copies == "x"
    shares = {
        source: count / word_counts.total() for source, count in word_counts.items()
    }
    assert shares == pytest.approx({"a": 1 / 6, "b": 2 / 6, None: 3 / 6}, abs=0.01)
    first_chunks = [chunk for chunk in outputs["packing"] if chunk.start == 0]
    assert ids(first_chunks) == ids(outputs["source_mixing"])
    assert sum(chunk.length for chunk in outputs["packing"]) == sum(
        chunk.doc_tokens for chunk in first_chunks
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    table(spark, SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
