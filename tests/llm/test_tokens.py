"""Tests for cached tokenization and token counts against the reference tokenizer libraries."""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from smeltery.llm import pretokens
from smeltery.llm.batches import TextBuffer
from smeltery.llm.pretokens import ID_TYPE, CachedEncoder, Vocabulary
from smeltery.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER, document_tokens
from smeltery.llm.token_counts import TokenCountTable, count_tokens
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_table_rows,
)

FRAGMENTS = [*"  \n\t\r\x1c \u0085 ▁é×中1;.,'sT", "   ", "the", "<|endoftext|>", "</s>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=5
)


@cache
def load_encoder_pair(name):
    """Return the reference library's encode function and the cached encoder."""
    vocabulary = Vocabulary.load(name)
    if name.endswith(".model"):
        return SentencePieceProcessor(
            model_proto=vocabulary.content
        ).encode, CachedEncoder(vocabulary)
    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    return lambda text: tokenizer.encode(
        text, add_special_tokens=False
    ).ids, CachedEncoder(vocabulary)


@pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER, PACKING_TOKENIZER, "word_bpe_49k.json"]
)
@settings(max_examples=300, deadline=None, database=None)
@given(texts=TEXTS)
def test_pretokenization_preserves_token_ids(name, texts):
    reference_encode, encoder = load_encoder_pair(name)
    encoded = (
        encoder.text_ids(TextBuffer.of(pa.array(texts, pa.string())))
        .arrow()
        .to_pylist()
    )
    assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in encoded] == [
        *map(reference_encode, texts)
    ]


def test_pretokenization_does_not_split_vocabulary_pieces():
    processor = SentencePieceProcessor(
        model_proto=Vocabulary.load(COUNTING_TOKENIZER).content
    )
    vocabulary_text = processor.decode(list(range(len(processor))))
    assert load_encoder_pair(COUNTING_TOKENIZER)[1].agrees_with_library(vocabulary_text)


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(pretokens, "_CACHE_BYTES", 600)
    encoder = CachedEncoder(Vocabulary.load(COUNTING_TOKENIZER))
    assert all(
        encoder.agrees_with_library(generate_text(n, 30, "ab")) for n in range(30)
    )


def test_rejects_tokenizer_incompatible_with_whitespace_splitting(tmp_path):
    config = json.loads(Vocabulary.load(PACKING_TOKENIZER).content)
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="cut into words"):
        Vocabulary.load("changed.json", str(tmp_path))


def test_token_count_lookup_has_no_false_positives():
    stored_pretokens = [
        b"a",
        b"a\x00",
        b"x" * 15,
        b"y" * 16,
        *(b"%d" % n for n in range(5_000)),
    ]
    token_counts = np.arange(len(stored_pretokens)) % 200
    table = TokenCountTable.of(TextBuffer.of(pa.array(stored_pretokens)), token_counts)
    actual = table.lookup(TextBuffer.of(pa.array(stored_pretokens)))
    assert actual[:4].tolist() == [0, 1, 2, -1]
    assert ((actual == token_counts) | (actual == -1)).all() and (
        actual == token_counts
    ).mean() > 0.9
    unknown_pretokens = [
        b"\x00",
        b"a\x00\x00",
        b"x" * 14,
        b"x" * 16,
        b"x" * 271,
        b"5000",
    ]
    assert (table.lookup(TextBuffer.of(pa.array(unknown_pretokens))) == -1).all()


def test_document_token_counts_match_reference_without_shuffle(spark, data_root):
    reference_encode, _ = load_encoder_pair(COUNTING_TOKENIZER)
    expected = [
        (doc["doc_id"], len(doc["text"].encode()), token_count, token_count > 4_096)
        for doc in read_table_rows(data_root / "sf0.01", "documents")
        for token_count in [len(reference_encode(doc["text"]))]
    ]
    result = document_tokens(spark, str(data_root / "sf0.01"))
    assert "Exchange" not in get_physical_plan(result) and collect_sorted_rows(
        result
    ) == sorted(expected)


@pytest.mark.parametrize(
    "name, entries", [(COUNTING_TOKENIZER, 50), (PACKING_TOKENIZER, 0)]
)
def test_counts_edge_case_texts_regardless_of_lookup_table_size(spark, name, entries):
    texts, (reference_encode, _) = [
        *EDGE_CASE_TEXTS,
        " " * 999,
        "z" * 30_000,
        generate_text(1, 90_000),
    ], load_encoder_pair(name)
    docs = make_documents(spark, texts).withColumns(
        {"row": lit("x"), "n_tokens": lit("x")}
    )
    result = count_tokens(
        docs.union(docs), Vocabulary.load(name), table_entries=entries
    )
    expected = [
        (n, "x", len(reference_encode(text or ""))) for n, text in enumerate(texts)
    ]
    assert collect_sorted_rows(result, "doc_id", "row", "n_tokens") == sorted(
        expected * 2
    )
    assert count_tokens(docs.limit(0), Vocabulary.load(name)).collect() == []
