"""Tests that source mixing meets hand-computed targets using exponentially tilted sampling rates."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from smeltery.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from smeltery.llm.queries import source_mix
from smeltery.llm.rows import word_count
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_table_rows,
    table,
)
from tests.sessions import override_broadcast_threshold, override_conf

DOCS_SCHEMA = "doc_id long, source string, words long, tilt string"
WEIGHTS_SCHEMA = "source string, weight double"


def group_by_source(rows):
    sources = defaultdict(list)
    for row in rows:
        sources[row.source].append(row)
    return sources


def taken(rows):
    return sum(row.copies * row.size for row in rows)


def test_source_mix_approximates_targets(spark, data_root):
    docs = read_table_rows(data_root / "sf0.01", "documents")
    result = source_mix(spark, str(data_root / "sf0.01"))
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result))
    assert re.search(r"Window \(\d+\)[^E]*SortMergeJoin", get_physical_plan(result))
    rows = result.collect()
    sizes = {doc["doc_id"]: len(doc["text"].encode().split()) for doc in docs}
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(sizes.items())
    assert all(
        row.taken == row.copies * row.size and 0 <= row.copies <= 3 for row in rows
    )
    sources = group_by_source(rows)
    weights = {name: 1 + i % 3 for i, name in enumerate(sorted(sources))}
    for name, source_rows in sources.items():
        target = sum(sizes.values()) * weights[name] / sum(weights.values())
        assert source_rows[0].target == pytest.approx(target) and taken(
            source_rows
        ) == pytest.approx(target, 0.02)


def test_capped_excess_is_redistributed_and_rates_are_exponential(spark):
    # Of 13,200 words, "a" is capped immediately and "b" only after that excess is redistributed.
    sizes = {
        "a": [40, 60],
        "b": [100] * 11,
        "c": [10, 20, 70] * 20,
        None: [5, 15, 80] * 90,
    }
    sizes |= {"unweighted": [1_000, 0, None], "wordless": [0]}
    rows = [
        (n, name, size, "x")
        for name, doc_sizes in sizes.items()
        for n, size in enumerate(doc_sizes)
    ]
    weights = [
        ("a", 1.0),
        ("b", 1.0),
        ("c", 1.0),
        (None, 0.5),
        (None, 0.5),
        ("wordless", 1.0),
    ]
    mixed = mix_sources(
        table(spark, DOCS_SCHEMA, rows),
        table(spark, WEIGHTS_SCHEMA, weights),
        col("words"),
    )
    sources = group_by_source(mixed.collect())
    targets = {
        "a": 300,
        "b": 3_300,
        "c": 4_800,
        None: 4_800,
        "unweighted": 0,
        "wordless": 0,
    }
    assert {
        name: source_rows[0].target for name, source_rows in sources.items()
    } == pytest.approx(targets)
    for name, source_rows in sources.items():
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            targets[name], abs=0.5
        )
        assert taken(source_rows) == pytest.approx(targets[name], abs=10)
        assert all(
            abs(row.copies - row.rate) < 1 and row.tilt == "x" for row in source_rows
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in source_rows
            if row.size and 0 < row.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
    assert [row.copies for row in sorted(sources["unweighted"])] == [0, 1, 1]
    copies = collect_sorted_rows(
        explode_copies(mixed).where("source = 'a'"), "doc_id", "copy"
    )
    assert copies == [(doc_id, copy) for doc_id in (0, 1) for copy in (0, 1, 2)]


def test_splits_large_classes_and_duplicate_rows_reproducibly(spark):
    rng = random.Random(0)
    rows = [(n, "copies", 50, "x") for n in range(3_000)] + [
        (None, "flood", 20, "x")
    ] * 2_000
    rows += [(n, "varied", int(rng.lognormvariate(4, 1.5)), "x") for n in range(500)]
    docs = table(spark, DOCS_SCHEMA, rows)

    def run_mix(partitioned_docs):
        weights = assign_cyclic_weights(docs, [1, 1, 2])
        return group_by_source(
            mix_sources(
                partitioned_docs, weights, col("words"), cell_rows=400
            ).collect()
        )

    first = run_mix(docs.repartition(6))
    with override_broadcast_threshold(spark, -1):
        second = run_mix(docs.repartition(2))
    for name, source_rows in first.items():
        assert taken(source_rows) == pytest.approx(source_rows[0].target, rel=0.005)
        assert name == "flood" or sorted(source_rows) == sorted(second[name])
    assert sum(map(len, first.values())) == len(rows)


@pytest.mark.parametrize("rate", [0.004, 0.026, 0.996])
def test_class_meets_quota_despite_per_cell_rounding(spark, rate):
    docs = spark.range(50_000).selectExpr("id AS doc_id", "'flood' AS source")
    weights = table(spark, WEIGHTS_SCHEMA, [("flood", 1.0)])
    mixed = mix_sources(docs, weights, lit(10), budget=rate, cell_rows=50)
    (copies,) = mixed.agg(F.sum("copies")).first()
    assert copies == pytest.approx(50_000 * rate, abs=20)


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs = table(spark, "source string", zip(["é", None, "a", "Z", "a", "😀", "￿"]))
    expected = {"Z": 1, "a": 2, "é": 3, "￿": 1, "😀": 2, None: 3}
    assert dict(collect_sorted_rows(assign_cyclic_weights(docs, [1, 2, 3]))) == expected


def test_weights_cycle_across_range_partitions(spark):
    names = [*sorted(f"host-{n}" for n in range(1_000)), None]
    docs = table(spark, "source string", [(name,) for name in reversed(names * 2)])
    with override_conf(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        weights = dict(collect_sorted_rows(assign_cyclic_weights(docs, range(7))))
    assert weights == {name: i % 7 for i, name in enumerate(names)}


def test_word_count_handles_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 200_000)]
    word_counts = collect_sorted_rows(
        make_documents(spark, texts).select("doc_id", word_count("text"))
    )
    assert word_counts == [
        (n, len((text or "").encode().split())) for n, text in enumerate(texts)
    ]


def test_empty_input_returns_no_rows(spark):
    docs = table(spark, DOCS_SCHEMA, [])
    assert (
        mix_sources(docs, assign_cyclic_weights(docs, [1]), col("words")).collect()
        == []
    )
