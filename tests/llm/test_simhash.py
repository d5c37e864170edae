"""Tests for SimHash fingerprints, the trie join and near-duplicate groups against brute force."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from smeltery.llm.hamming_trie import find_close_pairs, find_spanning_edges
from smeltery.llm.queries import near_duplicates
from smeltery.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_table_rows,
    table,
)
from tests.sessions import override_broadcast_threshold


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def make_clustered_fingerprints(count):
    """Generate chains and dense clusters of signed fingerprints by flipping a few bits at a time."""
    rng = random.Random(count)
    values = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(5))]
    while len(values) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        values.append(rng.choice(values[: rng.choice([1, count])]) ^ flip_mask)
    return sorted({value - 2**63 for value in values})


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS, "a b c d", generate_text(1, 70_000)], ids=lambda _: ""
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash((text or "").encode()) == reference_simhash(text)


@pytest.mark.parametrize("budget", [0, 1, 3, 6])
def test_trie_traversal_finds_each_close_pair_once(budget):
    leaves = [value + 2**63 for value in make_clustered_fingerprints(900)]
    pair_batches = find_close_pairs(
        np.array(leaves, np.uint64), np.array([0, len(leaves)]), budget
    )
    actual = sorted(pair for left, right in pair_batches for pair in zip(left, right))
    pairs = combinations(range(len(leaves)), 2)
    assert actual == [
        (a, b) for a, b in pairs if hamming_distance(leaves[a], leaves[b]) <= budget
    ]


@pytest.mark.parametrize("subtree_leaves", [50_000, 60])
def test_splitting_large_subtrees_preserves_connected_components(spark, subtree_leaves):
    values = make_clustered_fingerprints(900)
    fingerprints = table(spark, "fingerprint long", zip(values))
    edges = collect_sorted_rows(find_spanning_edges(fingerprints, 3, subtree_leaves))
    close_pairs = [
        pair for pair in combinations(values, 2) if hamming_distance(*pair) <= 3
    ]
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, close_pairs)


def test_near_duplicates_match_brute_force(spark, data_root):
    docs = read_table_rows(data_root / "sf0.01", "documents")
    fingerprints = {doc["doc_id"]: simhash(doc["text"].encode()) for doc in docs}
    close_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    expected = [
        (n, f"{fingerprints[n]:016x}", component_id)
        for n, component_id in reference_connected_components(
            fingerprints, close_pairs
        ).items()
    ]
    assert collect_sorted_rows(
        near_duplicates(spark, str(data_root / "sf0.01"))
    ) == sorted(expected)


@pytest.mark.parametrize("limit", [10 << 20, -1])
def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark, limit):
    long_text = generate_text(1, 5_000)
    second_text = generate_text(2, 50)
    third_text = generate_text(3, 50)
    rows = [
        (5, long_text),
        (3, f"{long_text} end"),
        (None, long_text.upper().replace("É", "é")),
        (3, second_text),
    ]
    rows += [
        (3, second_text),
        (8, None),
        (7, " "),
        (None, third_text),
        (None, third_text),
    ]
    docs = table(spark, "doc_id long, text string", rows).withColumn("key", lit("x"))
    with override_broadcast_threshold(spark, limit):
        groups = collect_sorted_rows(
            near_duplicate_groups(docs), "doc_id", "component_id"
        )
        deduplicated = collect_sorted_rows(drop_near_duplicates(docs))
    assert groups == [(None, None)] * 2 + [(None, 3)] + [(3, 3)] * 3 + [
        (5, 3),
        (7, 7),
        (8, 7),
    ]
    assert len(deduplicated) == 4
    representatives = [
        (None, third_text),
        (3, f"{long_text} end"),
        (3, second_text),
        (7, " "),
    ]
    assert set(deduplicated) == {(*row, "x") for row in representatives}


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
