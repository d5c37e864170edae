"""Exact token counting without a shuffle, using a two-tier pre-token cache.

The first tier is a broadcast hash table mapping frequent pre-tokens to token counts, probed for a
whole block of texts at once. Misses fall back to the worker-local cache, and then to the tokenizer.
The table stores full keys, so it affects only performance and never the counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from smeltery.llm.batches import TextBuffer, segment_sums, iter_text_blocks
from smeltery.llm.pretokens import (
    BLOCK_BYTES,
    ID_TYPE,
    CachedEncoder,
    Vocabulary,
    get_worker_encoder,
)
from smeltery.llm.rows import unwrap_rows, utf8_bytes, wrap_rows
from smeltery.llm.workers import Batches, make_arrow_udf, map_batches

_MAX_KEY_BYTES = 15
_MAX_PROBES = 3
_CANDIDATES_PER_TEXT = 100
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIERS = np.uint64([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F])


@dataclass(frozen=True)
class TokenCountTable:
    """An open-addressing hash table mapping pre-tokens to token counts.

    Each slot is 17 bytes: two 64-bit words for the pre-token and its length, and a one-byte count.
    """

    low: np.ndarray
    high: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, pretokens: TextBuffer, token_counts: np.ndarray) -> TokenCountTable:
        """Build a table from distinct pre-tokens. Earlier entries take priority on collisions."""
        size = 2 * len(pretokens) + _MAX_PROBES
        table = cls(
            np.zeros(size, np.uint64),
            np.zeros(size, np.uint64),
            np.zeros(size, np.uint8),
        )
        low, high, initial_slots = table._keys(pretokens)
        pending = np.flatnonzero(
            (pretokens.lengths <= _MAX_KEY_BYTES) & (token_counts < 256)
        )
        for probe in range(_MAX_PROBES):
            slots, first_idx = np.unique(
                initial_slots[pending] + probe, return_index=True
            )
            is_free = table.high[slots] == 0
            slots = slots[is_free]
            inserted = pending[first_idx[is_free]]
            table.low[slots], table.high[slots] = low[inserted], high[inserted]
            table.tokens[slots] = token_counts[inserted]
            pending = np.delete(pending, first_idx[is_free])
        return table

    def lookup(self, pretokens: TextBuffer) -> np.ndarray:
        """Return the token count for each pre-token, or -1 if it is not in the table."""
        low, high, slots = self._keys(pretokens)
        token_counts = np.full(len(pretokens), -1)
        pending = np.arange(len(pretokens))
        for _ in range(_MAX_PROBES):
            is_hit = (self.low[slots] == low) & (self.high[slots] == high)
            token_counts[pending[is_hit]] = self.tokens[slots[is_hit]]
            misses = np.flatnonzero(~is_hit)
            pending = pending[misses]
            low = low[misses]
            high = high[misses]
            slots = slots[misses] + 1
        return token_counts

    def _keys(self, pretokens: TextBuffer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each key's low and high 64-bit words and its initial slot.

        Keys include their length, so a stored key never matches a longer pre-token.
        """
        padded = np.pad(pretokens.data, (0, 16))
        words = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
        starts = pretokens.offsets[:-1]
        sizes = np.minimum(pretokens.lengths, _MAX_KEY_BYTES + 1)
        low = words[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        high = (
            words[starts + 8] & _LOW_BYTE_MASKS[(sizes - 8).clip(0, 7)]
            | sizes.view(np.uint64) << 56
        )
        hashes = ((low ^ low >> 29) * _HASH_MULTIPLIERS[0] + high) * _HASH_MULTIPLIERS[
            1
        ] >> 32
        return (
            low,
            high,
            (hashes * (len(self.tokens) - _MAX_PROBES + 1) >> 32).view(np.int64),
        )


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    table_entries: int = 1 << 18,
    sample_size: int = 8_000,
) -> DataFrame:
    """Add `n_bytes` and `n_tokens` for each full text. Both are 0 for null or empty text.

    No BOS, EOS or other special tokens are added, and special-token strings in the text follow the
    tokenizer library's defaults. The lookup table holds at most `table_entries` frequent pre-tokens
    from a random sample of about `sample_size` texts; neither setting affects the result.

    Every row, including duplicates, is counted independently. Empty input returns an empty result.
    Input columns pass through unless an added column of the same name replaces them.
    """
    spark = docs.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
    texts = docs.select(utf8_bytes(text).alias("text"))
    sample_df = texts.sample(min(sample_size / max(docs.count(), 1), 1.0), seed=0)
    candidates = map_batches(
        sample_df,
        _select_frequent_pretokens,
        "pretoken binary, count long",
        broadcast_vocab,
    ).toArrow()
    ranked = candidates.group_by("pretoken", use_threads=False).aggregate(
        [("count", "sum")]
    )
    ranked = ranked.sort_by([("count_sum", "descending")])
    top_pretokens = ranked["pretoken"][:table_entries].combine_chunks()
    token_counts = (
        CachedEncoder(vocabulary).pretoken_ids(top_pretokens).lengths
        // ID_TYPE.itemsize
    )
    broadcast_table = spark.sparkContext.broadcast(
        TokenCountTable.of(TextBuffer.of(top_pretokens), token_counts)
    )

    count_udf = make_arrow_udf(
        spark, _count_batch_tokens, "long", broadcast_vocab, broadcast_table
    )
    wrapped_df = wrap_rows(docs, text=utf8_bytes(text))
    return unwrap_rows(
        wrapped_df, n_bytes=length("text").cast("long"), n_tokens=count_udf("text")
    )


def _select_frequent_pretokens(
    batches: Batches, vocabulary: Broadcast[Vocabulary]
) -> Batches:
    """Yield each block's most frequent short pre-tokens, up to `_CANDIDATES_PER_TEXT` per text."""
    encoder = get_worker_encoder(vocabulary.value)
    for batch in batches:
        for _, texts in iter_text_blocks(batch["text"], BLOCK_BYTES):
            pretokens, _ = encoder.pretokens(texts)
            short_pretokens = pretokens.arrow().filter(
                pretokens.lengths <= _MAX_KEY_BYTES
            )
            values, counts = pc.value_counts(
                short_pretokens.cast(pa.binary())
            ).flatten()
            top_idx = np.argsort(-counts.to_numpy())[
                : _CANDIDATES_PER_TEXT * len(texts)
            ]
            yield pa.record_batch({"pretoken": values, "count": counts}).take(top_idx)


def _count_batch_tokens(
    column: pa.Array,
    vocabulary: Broadcast[Vocabulary],
    table: Broadcast[TokenCountTable],
) -> pa.Array:
    encoder = get_worker_encoder(vocabulary.value)
    totals = np.zeros(len(column), np.int64)
    for rows, texts in iter_text_blocks(column, BLOCK_BYTES):
        pretokens, bounds = encoder.pretokens(texts)
        token_counts = table.value.lookup(pretokens)
        misses = np.flatnonzero(token_counts < 0)
        token_ids = encoder.pretoken_ids(pretokens.arrow().take(misses))
        token_counts[misses] = token_ids.lengths // ID_TYPE.itemsize
        totals[rows] = segment_sums(token_counts, bounds)
    return pa.array(totals)
