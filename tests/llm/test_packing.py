"""Tests that packing keeps each token exactly once, respects all limits and needs little padding."""

from __future__ import annotations

import random
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from smeltery.llm.packing import (
    SequenceLimits,
    build_sequences,
    chunk_documents,
    assign_sequences,
    pack_examples,
)
from smeltery.llm.pretokens import Vocabulary
from smeltery.llm.queries import PACKING_TOKENIZER, packed_documents
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_table_rows,
    table,
)

EXAMPLES_SCHEMA = "id long, length long, loss_tokens long, pool string"


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_buffer(Vocabulary.load(PACKING_TOKENIZER).content)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def group_contiguous_sequences(rows):
    """Group rows by sequence, asserting that their offsets are contiguous."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.offset, row.length)):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        sequences[row.sequence_id].append(row)
    return list(sequences.values())


def test_packed_documents_cover_all_tokens_with_high_utilization(
    spark, data_root, ids_of
):
    token_ids = {
        d["doc_id"]: ids_of(d["text"])
        for d in read_table_rows(data_root / "sf0.01", "documents")
    }
    chunks = packed_documents(spark, str(data_root / "sf0.01")).collect()
    covered_tokens = Counter()
    for chunk in sorted(chunks):
        chunk_token_ids = token_ids[chunk.doc_id][
            chunk.start : chunk.start + chunk.length
        ]
        assert chunk.ids_crc32 == zlib.crc32(
            struct.pack(f"<{chunk.length}I", *chunk_token_ids)
        )
        assert (chunk.start, chunk.doc_tokens) == (
            covered_tokens[chunk.doc_id],
            len(token_ids[chunk.doc_id]),
        )
        covered_tokens[chunk.doc_id] += chunk.length
    assert covered_tokens == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    sequence_lengths = [
        sum(chunk.length for chunk in sequence)
        for sequence in group_contiguous_sequences(chunks)
    ]
    assert max(sequence_lengths) <= 2_048 and np.mean(sequence_lengths) > 0.99 * 2_048


def test_sequences_preserve_token_ids_of_edge_case_texts(spark, ids_of):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 20_000)]
    vocabulary = Vocabulary.load(PACKING_TOKENIZER)
    chunks = chunk_documents(
        make_documents(spark, texts), vocabulary, end_id=1, max_tokens=100
    )
    packed = pack_examples(
        chunks, ["doc_id", "start"], SequenceLimits(tokens=100), pool_examples=200
    )
    sequences = {
        row.sequence_id: row for row in build_sequences(packed, -1, 100).collect()
    }
    actual = defaultdict(list)
    for chunk in sorted(packed.collect()):
        ids = sequences[chunk.sequence_id].input_ids
        actual[chunk.doc_id] += ids[chunk.offset : chunk.offset + chunk.length]
    assert actual == dict(enumerate(map(ids_of, texts)))
    for sequence in sequences.values():
        used_tokens = sum(sequence.segment_lengths)
        assert sequence.input_ids[used_tokens:] == (
            [] if used_tokens.bit_count() == 1 else [-1] * (100 - used_tokens)
        )


def test_pairs_examples_with_high_and_low_loss_token_counts():
    requirements = np.array([[50, 1, 45]] * 10 + [[50, 1, 5]] * 10)
    sequences, _ = assign_sequences(
        requirements, SequenceLimits(tokens=100, segments=9, loss_tokens=50)
    )
    assert sequences.tolist() == [*range(10), *range(10)]


def test_respects_all_limits_regardless_of_row_order(spark):
    rng = random.Random(0)
    limits = SequenceLimits(tokens=512, segments=6, loss_tokens=250)
    lengths = [rng.randint(1, 200) for _ in range(1_500)]
    rows = [
        (n, length, rng.randint(0, length), "x") for n, length in enumerate(lengths)
    ]
    packed = pack_examples(
        table(spark, EXAMPLES_SCHEMA, rows), ["id"], limits, pool_examples=500
    )
    sequences = group_contiguous_sequences(packed.collect())
    usage = np.array(
        [np.sum([(r.length, 1, r.loss_tokens) for r in s], axis=0) for s in sequences]
    )
    assert (usage <= limits).all() and (usage.mean(axis=0) / limits).max() > 0.88
    reordered = table(spark, EXAMPLES_SCHEMA, rows[::-1]).repartition(5)
    assert collect_sorted_rows(
        pack_examples(reordered, ["id"], limits, pool_examples=500)
    ) == collect_sorted_rows(packed)


def test_preserves_null_and_oversized_examples(spark):
    rows = [(None, None, None, "a"), (1, 11, 0, "b"), (2, 9, 6, "c"), (3, 10, -1, "d")]
    packed = pack_examples(
        table(spark, EXAMPLES_SCHEMA, rows), ["id"], SequenceLimits(10, 2, 5)
    )
    expected = [("a", 0, 10), ("b", None, None), ("c", None, None), ("d", 0, 0)]
    assert collect_sorted_rows(packed, "pool", "sequence_id", "offset") == expected
    assert pack_examples(table(spark, EXAMPLES_SCHEMA, []), ["id"]).collect() == []


def test_distributes_duplicate_rows_across_pools(spark):
    duplicates = spark.range(0, 3_000, 1, 6).selectExpr(
        "7 AS id", "512 AS length", "0 AS loss_tokens"
    )
    sequences = group_contiguous_sequences(
        pack_examples(duplicates, ["id"], pool_examples=100).collect()
    )
    assert sum(map(len, sequences)) == 3_000 and max(map(len, sequences)) == 4
    assert len({sequence[0].sequence_id >> 32 for sequence in sequences}) > 1
