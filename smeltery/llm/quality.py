"""Quality filtering with two heuristic rules and boosted trees over per-document statistics.

The trees are trained on a bounded sample of labelled rows. Scoring is one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from smeltery.llm.batches import iter_text_blocks
from smeltery.llm.boosted_trees import Forest, fit_forest
from smeltery.llm.rows import quoted_col, unwrap_rows, utf8_bytes, wrap_rows
from smeltery.llm.text_statistics import COUNTS, text_statistics
from smeltery.llm.workers import make_arrow_udf

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_BLOCK_BYTES = 1 << 18
_COUNTS_SCHEMA = ", ".join(f"{name} long" for name in COUNTS)


@dataclass(frozen=True)
class Feature:
    """A model feature: a raw count, or its ratio to the count named by `per`.

    `direction` is the monotonic constraint: increasing (1), decreasing (-1) or none (0).
    """

    count: str
    per: str | None = None
    direction: int = 0

    def values(self, counts: Mapping[str, pa.Array]) -> np.ndarray:
        divisor = np.maximum(counts[self.per].to_numpy(), 1) if self.per else 1
        return counts[self.count].to_numpy() / divisor


FEATURES = (
    Feature("n_words", direction=1),
    Feature("word_chars", "n_words"),
    Feature("n_words", "n_lines"),
    Feature("n_distinct_words", "n_words"),
    Feature("n_punctuation", "n_words"),
    Feature("n_symbols", "n_words", direction=-1),
    Feature("n_repeat_words", "n_words", direction=-1),
    Feature("n_dup_lines", "n_lines", direction=-1),
    Feature("n_capitals", "word_chars", direction=-1),
    Feature("n_digits", "word_chars", direction=-1),
)


@dataclass(frozen=True)
class QualityModel:
    features: tuple[Feature, ...]
    forest: Forest


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    features: Sequence[Feature] = FEATURES,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_training_rows: int = 20_000,
) -> QualityModel:
    """Train the model on at most `max_training_rows` labelled documents, sampled by id hash.

    `labels` maps ids to 1 (good) or 0 (bad). Null ids and labels are ignored, and an id with
    several labels gets the lowest. A model trained without any labels rejects no documents.
    """
    labels_df = labels.select(
        quoted_col(doc_id).alias("id"), quoted_col(label).cast("int").alias("label")
    )
    sampled_labels_df = (
        labels_df.dropna()
        .groupBy("id")
        .agg((F.min("label") > 0).cast("int").alias("good"))
        .orderBy(xxhash64("id"), "id")
        .limit(max_training_rows)
    )
    statistics_udf = make_arrow_udf(
        docs.sparkSession, _compute_statistics, _COUNTS_SCHEMA
    )
    sample = (
        docs.select(quoted_col(doc_id).alias("id"), utf8_bytes(text).alias("text"))
        .join(broadcast(sampled_labels_df), "id")
        .withColumn("counts", statistics_udf("text"))
        .select("id", "good", "counts.*")
        .distinct()
        .orderBy(xxhash64("id", *COUNTS), "id")
        .limit(max_training_rows)
        .toArrow()
    )
    directions = [feature.direction for feature in features]
    forest = fit_forest(
        _build_feature_matrix(features, sample), sample["good"].to_numpy(), directions
    )
    return QualityModel(tuple(features), forest)


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text", min_score: float = 0.5
) -> DataFrame:
    """Add the `text_statistics` counts, `base_failed`, `kept` and the model's `quality_score`.

    A text fails the base rules if it has fewer than 50 words (including null and empty texts) or
    if over half its words are in repeated trigrams. `kept` is true if it passes both rules and
    scores at least `min_score`.

    Every row, including duplicates, is scored independently on its full text. Empty input returns
    an empty result. Input columns pass through unless an added column of the same name replaces
    them.
    """
    return_schema = f"{_COUNTS_SCHEMA}, score double"
    score_udf = make_arrow_udf(docs.sparkSession, _score_texts, return_schema, model)
    metrics = col("found")
    is_repetitive = (
        100 * metrics["n_repeat_words"] > MAX_REPEATED_PERCENT * metrics["n_words"]
    )
    base_failed = (metrics["n_words"] < MIN_WORDS) | is_repetitive
    return unwrap_rows(
        wrap_rows(docs, found=score_udf(utf8_bytes(text))),
        **{name: metrics[name] for name in COUNTS},
        base_failed=base_failed,
        kept=~base_failed & (metrics["score"] >= min_score),
        quality_score=metrics["score"],
    )


def _build_feature_matrix(
    features: Sequence[Feature], counts: pa.Table | pa.RecordBatch
) -> np.ndarray:
    return np.stack([feature.values(counts) for feature in features], axis=1)


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    block_stats = (
        text_statistics(block) for _, block in iter_text_blocks(texts, _BLOCK_BYTES)
    )
    return pa.concat_batches(map(pa.record_batch, block_stats)).to_struct_array()


def _score_texts(texts: pa.Array, model: QualityModel) -> pa.StructArray:
    counts = pa.RecordBatch.from_struct_array(_compute_statistics(texts))
    scores = model.forest.probabilities(_build_feature_matrix(model.features, counts))
    return counts.append_column("score", pa.array(scores)).to_struct_array()
