"""Tests for language identification, evaluated on held-out texts."""

from __future__ import annotations

import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from smeltery.llm.language_id import (
    LanguageModel,
    build_codewords,
    identify_languages,
    train_language_model,
)
from smeltery.llm.queries import document_languages, with_languages
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import make_documents, generate_text, read_table_rows, table

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Nine synthetic languages, each sharing half its alphabet with the next.
ALPHABETS = {
    f"l{n}": "abcdefghijklmnopqrstuvwxyzαβγδ"[3 * n : 3 * n + 6] for n in range(9)
}


def make_labelled_documents(spark, languages, seeds):
    rows = [
        (seed, generate_text(seed, 40, ALPHABETS[lang]), lang)
        for lang in languages
        for seed in seeds
    ]
    return table(spark, LABELLED_SCHEMA, rows)


@pytest.fixture(scope="module")
def two_languages(spark):
    return train_language_model(make_labelled_documents(spark, ["l0", "l4"], range(20)))


def test_predicts_language_of_held_out_documents(spark, data_root):
    data_dir = data_root / "sf0.01"
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(data_dir, "documents")
    }
    rows = document_languages(spark, str(data_dir)).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )


def test_random_codewords_distinguish_many_similar_languages(spark):
    model = train_language_model(
        make_labelled_documents(spark, ALPHABETS, range(30)), texts_per_language=15
    )
    result_df = identify_languages(
        make_labelled_documents(spark, ALPHABETS, range(100, 110)), model
    )
    assert all(
        row.lang_pred == row.lang and not row.ambiguous for row in result_df.collect()
    )


@pytest.mark.parametrize("languages", [4, 6, 7, 40])
def test_decoding_corrects_single_bit_errors(languages):
    codewords = build_codewords(languages)
    assert min((left != right).sum() for left, right in combinations(codewords, 2)) >= 4
    model = LanguageModel(
        (), codewords, np.empty((0, codewords.shape[1])), np.ones(codewords.shape)
    )
    for language, codeword in enumerate(codewords):
        corrupted = codeword * (1 - 2 * np.eye(len(codeword)))
        assert (model.losses(corrupted).argmin(axis=1) == language).all()


def test_loss_downweights_unreliable_bits():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([[1.0, -1.0]])
    model = LanguageModel(
        (), codewords, np.empty((0, 2)), np.array([[0.9, 0.1], [0.5, 0.5]])
    )
    assert model.losses(margins)[0] == pytest.approx(
        [0.9 / np.e + 0.1 * np.e, np.cosh(1)]
    )


def test_texts_without_letters_are_undetermined_and_evenly_mixed_texts_are_ambiguous(
    spark, two_languages
):
    monolingual_texts = [generate_text(7, 20, ALPHABETS[lang]) for lang in ("l0", "l4")]
    texts = [
        None,
        "",
        "12 + 3 … ́",
        monolingual_texts[0].upper(),
        " ".join(monolingual_texts),
    ]
    result_df = identify_languages(
        make_documents(spark, texts), two_languages, least_lead=0.5
    )
    rows = collect_sorted_rows(result_df, "doc_id", "lang_pred", "score", "ambiguous")
    assert rows[:3] == [(n, "und", 0.0, False) for n in range(3)]
    assert rows[3] == (3, "l0", pytest.approx(1), False)
    assert rows[4][3]


def test_long_text_is_not_truncated(spark, two_languages):
    text = f"{generate_text(1, 30_000, ALPHABETS['l0'])} {generate_text(2, 60_000, ALPHABETS['l4'])}"
    result_df = identify_languages(make_documents(spark, [text, text]), two_languages)
    assert collect_sorted_rows(result_df, "lang_pred") == [("l4",), ("l4",)]


def test_preserves_other_columns_without_shuffle(spark, two_languages):
    docs_df = make_documents(spark, ["abc fed"]).withColumns(
        dict.fromkeys(["found", "SCORE"], lit("x"))
    )
    result_df = identify_languages(docs_df, two_languages)
    assert result_df.columns == [
        "doc_id",
        "text",
        "found",
        "lang_pred",
        "score",
        "ambiguous",
    ]
    assert collect_sorted_rows(result_df, "found", "lang_pred") == [("x", "l0")]
    assert "Exchange" not in get_physical_plan(result_df)


def test_training_excludes_held_out_and_unlabelled_rows(spark):
    def get_label(doc_id):
        return (
            "held"
            if zlib.crc32(b"%d" % doc_id) % 4 == 2
            else None if doc_id % 2 else "seen"
        )

    docs_df = table(
        spark,
        LABELLED_SCHEMA,
        [(n, generate_text(n, 9), get_label(n)) for n in range(30)],
    )
    assert set(collect_sorted_rows(with_languages(docs_df), "lang_pred", "score")) == {
        ("seen", 1.0)
    }
    assert set(
        collect_sorted_rows(
            with_languages(docs_df.filter("lang = 'held'")), "lang_pred"
        )
    ) == {("und",)}
    assert with_languages(docs_df.limit(0)).count() == 0
