"""Language identification with error-correcting output codes.

Each language has a codeword of +1 and -1, and each bit of the code has a binary naive Bayes
classifier over hashed character n-grams. A text is assigned the language whose codeword is nearest
to the classifiers' margins. Distance is the exponential loss, with each bit weighted by its
classifier's accuracy on that language (Escalera, Pujol and Radeva, "On the Decoding Process in
Ternary Error-Correcting Output Codes", 2010).

Training runs two aggregations, so only counts reach the driver. Prediction requires no shuffle.
"""

from __future__ import annotations

import math
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, get, lit, pmod, xxhash64

from smeltery.llm.rows import quoted_col, unwrap_rows, utf8_bytes, wrap_rows
from smeltery.llm.workers import Batches, make_arrow_udf, map_batches
from smeltery.scratch import materialize, scratch_scope

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_WINDOW = 1 << 15
# Probability mass spread uniformly over the buckets to cover n-grams unseen in a language.
_SMOOTHING = 0.01
_MAX_MARGIN = 3.0


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model.

    `codewords` and `reliability` have shape (languages, bits); `weights` has shape (buckets, bits).
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's classifier margins (mean n-gram weights) and its n-gram count."""
        sums = np.zeros((len(texts), self.weights.shape[1]))
        ngram_counts = np.zeros(len(texts))
        for row, text in enumerate(texts):
            for buckets in _ngram_buckets(text.as_py()):
                sums[row] += np.ones(len(buckets), np.float32) @ self.weights.take(
                    buckets, axis=0
                )
                ngram_counts[row] += len(buckets)
        return sums / np.maximum(ngram_counts, 1)[:, None], ngram_counts

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Return the loss-weighted distance from each row of margins to each codeword."""
        margins = margins.clip(-_MAX_MARGIN, _MAX_MARGIN)
        bit_weights = self.reliability / self.reliability.sum(axis=1, keepdims=True)
        positive = bit_weights * (self.codewords > 0)
        negative = bit_weights * (self.codewords < 0)
        return np.exp(-margins) @ positive.T + np.exp(margins) @ negative.T


def build_codewords(num_languages: int) -> np.ndarray:
    """Build an exhaustive code for up to six languages, else pick the best-separated random one."""
    if num_languages <= 6:
        splits = np.arange(1, 1 << max(num_languages - 1, 0))
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        np.resize([1, -1], (num_languages, 1)), math.ceil(10 * math.log2(num_languages))
    )
    codes = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max()
    )


def train_language_model(
    labelled_docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    texts_per_language: int = 2_000,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit the per-bit classifiers on full texts, ignoring rows with a null label or no letters.

    Samples about `texts_per_language` texts per language by text hash, or all if there are fewer.
    Only the `max_languages` most frequent labels are used, which bounds the model size.
    """
    rows = labelled_docs.filter(
        quoted_col(label_col).isNotNull() & quoted_col(text_col).rlike(r"\p{L}")
    ).select(
        quoted_col(label_col).cast("string").alias("label"),
        utf8_bytes(text_col).alias("text"),
    )
    ranked_labels = rows.groupBy("label").count().orderBy(desc("count"), "label")
    label_counts = dict(ranked_labels.take(max_languages))
    languages = tuple(sorted(label_counts))
    codewords = build_codewords(len(languages))
    weights = np.zeros((_BUCKETS, codewords.shape[1]), np.float32)
    model = LanguageModel(languages, codewords, weights, np.ones(codewords.shape))
    if len(languages) < 2:
        return model

    language_id = (array_position(lit(list(languages)), col("label")) - 1).cast("int")
    text_count = get(lit([label_counts[name] for name in languages]), language_id)
    sampled_rows = rows.filter(pmod(xxhash64("text"), text_count) < texts_per_language)
    with scratch_scope():
        sample = materialize(sampled_rows.select(language_id.alias("language"), "text"))
        frequencies = _sum_to_dense_matrix(
            map_batches(sample, _count_ngrams, _SPARSE_COUNTS_SCHEMA),
            (len(languages), _BUCKETS),
        )
        model = replace(model, weights=_fit_bit_classifiers(frequencies, codewords))
        broadcast_model = sample.sparkSession.sparkContext.broadcast(model)
        shape = (len(languages), codewords.shape[1] + 1)
        correct_counts = _sum_to_dense_matrix(
            map_batches(
                sample, _count_correct_bits, _SPARSE_COUNTS_SCHEMA, broadcast_model
            ),
            shape,
        )
    return replace(
        model, reliability=(correct_counts[:, :-1] + 1) / (correct_counts[:, -1:] + 2)
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    least_lead: float = 0.1,
) -> DataFrame:
    """Add the predicted language `lang_pred`, its `score` from 0 to 1, and an `ambiguous` flag.

    Scores sum to 1 across languages, and confidence grows with text length. Texts are never
    truncated. A prediction is ambiguous if its score exceeds the runner-up's by less than
    `least_lead`; exact ties go to the first language by name. A text that is null or has no letters
    is labelled `und`, with score 0 and not ambiguous, as is every text if the model is empty.

    Rows are scored independently, including duplicates, and empty input gives empty output. Input
    columns are preserved, except that added columns overwrite any with the same name.
    """
    spark = docs.sparkSession
    result_schema = "lang_pred string, score double, ambiguous boolean"
    broadcast_model = spark.sparkContext.broadcast(model)
    decode_udf = make_arrow_udf(
        spark, _decode, result_schema, broadcast_model, least_lead
    )
    output_cols = {
        name: col("found")[name] for name in ("lang_pred", "score", "ambiguous")
    }
    return unwrap_rows(
        wrap_rows(docs, found=decode_udf(utf8_bytes(text_col))), **output_cols
    )


@cache
def _alphabet() -> np.ndarray:
    """Build a code point lookup that lowercases letters and marks and maps the rest to 0."""
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0
        for c in characters
    )
    return np.fromiter(folded, np.uint32)


def _ngram_buckets(text_bytes: bytes) -> Iterator[np.ndarray]:
    """Yield a text's n-gram hash buckets one window at a time, or nothing if it has no letters."""
    text = text_bytes.decode(errors="replace")
    if not any(map(str.isalpha, text)):
        return
    symbols = _alphabet().take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    )
    symbols = symbols[np.append(True, (symbols[1:] | symbols[:-1]) > 0)]
    for start in range(0, len(symbols), _WINDOW):
        window = symbols[start : start + _WINDOW + _MAX_NGRAM_LENGTH - 1]
        ngram_hashes = [window * _HASH_MULTIPLIER]
        for n in range(1, _MAX_NGRAM_LENGTH):
            ngram_hashes.append(
                (ngram_hashes[-1][:-1] + window[n:] + n) * _HASH_MULTIPLIER
            )
        yield np.concatenate([hashes[:_WINDOW] for hashes in ngram_hashes]) >> (
            32 - _BUCKET_BITS
        )


_SPARSE_COUNTS_SCHEMA = "language long, feature long, count long"


def _to_sparse_counts(language_id: int, counts: np.ndarray) -> pa.RecordBatch:
    nonzero = np.flatnonzero(counts)
    language_ids = np.full(len(nonzero), language_id, np.int64)
    return pa.record_batch(
        {"language": language_ids, "feature": nonzero, "count": counts[nonzero]}
    )


def _sum_to_dense_matrix(
    sparse_counts: DataFrame, shape: tuple[int, int]
) -> np.ndarray:
    sums = (
        sparse_counts.groupBy("language", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    matrix = np.zeros(shape)
    matrix[sums["language"].to_numpy(), sums["feature"].to_numpy()] = sums[
        "count"
    ].to_numpy()
    return matrix


def _group_by_language(batches: Batches) -> Iterator[tuple[int, pa.Array]]:
    for batch in batches:
        language_ids = batch["language"].to_numpy()
        for language_id in np.unique(language_ids):
            yield language_id, batch["text"].filter(language_ids == language_id)


def _count_ngrams(batches: Batches) -> Batches:
    for language_id, texts in _group_by_language(batches):
        counts = np.zeros(_BUCKETS, np.int64)
        for text in texts:
            for buckets in _ngram_buckets(text.as_py()):
                np.add.at(counts, buckets, 1)
        yield _to_sparse_counts(language_id, counts)


def _count_correct_bits(batches: Batches, shared: Broadcast[LanguageModel]) -> Batches:
    """Count correctly classified texts per language and bit, appending the total text count."""
    model = shared.value
    for language_id, texts in _group_by_language(batches):
        is_correct = model.margins(texts)[0] * model.codewords[language_id] > 0
        yield _to_sparse_counts(
            language_id, np.append(is_correct.sum(axis=0), len(texts))
        )


def _fit_bit_classifiers(frequencies: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Fit per-bit log-likelihood ratios, scaled so each side's nearest language scores +1 or -1."""
    probs = frequencies / np.maximum(frequencies.sum(axis=1, keepdims=True), 1)
    probs += _SMOOTHING / _BUCKETS
    probs /= probs.sum(axis=1, keepdims=True)
    positive, negative = codewords > 0, codewords < 0
    log_ratios = np.log(probs.T @ positive / positive.sum(0)) - np.log(
        probs.T @ negative / negative.sum(0)
    )
    expected_margins = probs @ log_ratios
    upper = expected_margins.min(axis=0, where=positive, initial=np.inf)
    lower = expected_margins.max(axis=0, where=negative, initial=-np.inf)
    return ((2 * log_ratios - upper - lower) / np.maximum(upper - lower, 0.01)).astype(
        np.float32
    )


def _decode(
    texts: pa.Array, shared: Broadcast[LanguageModel], least_lead: float
) -> pa.Array:
    model = shared.value
    margins, ngram_counts = model.margins(texts)
    losses = model.losses(margins)
    excess_loss = losses - losses.min(axis=1, keepdims=True, initial=np.inf)
    # A margin is a mean, so its standard error shrinks with the square root of the character count.
    odds = np.exp(-excess_loss * np.sqrt(ngram_counts / _MAX_NGRAM_LENGTH)[:, None])
    # Pad with two zero columns so the top two scores exist even with fewer than two languages.
    scores = (
        np.pad(odds / odds.sum(axis=1, keepdims=True), ((0, 0), (0, 2)))
        * (ngram_counts > 0)[:, None]
    )
    runner_up, best = np.sort(scores, axis=1)[:, -2:].T
    labels = pa.array([*model.languages, UNDETERMINED])
    predictions = labels.take(
        np.where(best > 0, scores.argmax(axis=1), len(model.languages))
    )
    ambiguous = (best > 0) & (best - runner_up < least_lead)
    return pa.StructArray.from_arrays(
        [predictions, pa.array(best), pa.array(ambiguous)],
        ["lang_pred", "score", "ambiguous"],
    )
