"""Pack examples into training sequences under three simultaneous limits.

Each example has a demand vector: its tokens, one segment, and its loss tokens. A sequence is filled
greedily with the example that fits and whose demand has the largest weighted dot product with the
remaining capacity (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011). A sequence that is
close to one limit is therefore filled with examples that mostly use the others.

Examples are hash-partitioned into pools of bounded size, which are packed independently. This also
shuffles the corpus, at the cost of one partially filled sequence per pool.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from smeltery.llm.batches import (
    TextBuffer,
    lengths_to_offsets,
    concat_ranges,
    iter_text_blocks,
)
from smeltery.llm.pretokens import BLOCK_BYTES, ID_TYPE, Vocabulary, get_worker_encoder
from smeltery.llm.rows import (
    quoted_col,
    salt_skewed_hashes,
    unwrap_rows,
    utf8_bytes,
    wrap_rows,
)
from smeltery.llm.workers import Batches, make_arrow_udf, map_batches, ship_library
from smeltery.scratch import materialize


class SequenceLimits(NamedTuple):
    """Capacity limits for a single sequence."""

    tokens: int = 2_048
    segments: int = 256
    loss_tokens: int = 2_048


def chunk_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    max_tokens: int = SequenceLimits().tokens,
    doc_id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split into chunks of at most `max_tokens` ids.

    Each chunk has its `doc_id`, its `start` offset in the document, its `length`, its `ids` as
    little-endian 32-bit integers, the document's `doc_tokens`, and `loss_tokens`, which excludes
    the first token because there is no context to predict it from. A null or empty text yields only
    the end id, and long texts are never truncated. Duplicate rows each produce their own chunks,
    and other columns are dropped.
    """
    rows = docs.select(
        quoted_col(doc_id_col).alias("doc_id"), utf8_bytes(text_col).alias("text")
    )
    chunk_ddl = "start long, length long, ids binary, doc_tokens long, loss_tokens long"
    schema = StructType([rows.schema["doc_id"], *StructType.fromDDL(chunk_ddl)])
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return map_batches(
        rows, _chunk_batches, schema, broadcast_vocabulary, end_id, max_tokens
    )


def pack_examples(
    examples: DataFrame,
    key: Sequence[str],
    limits: SequenceLimits = SequenceLimits(),
    tokens_col: str = "length",
    loss_tokens_col: str = "loss_tokens",
    pool_examples: int = 4_096,
) -> DataFrame:
    """Assign each example a `sequence_id` and a zero-based token `offset`, leaving no gaps.

    The `key` columns determine the pool and break ties, so the result is independent of row order.
    Keys may be null or duplicated; each row is packed separately. Null or negative sizes are
    treated as 0. An example that exceeds a limit on its own is kept, with both columns null. Empty
    input gives empty output. Input columns are preserved, except that added columns overwrite any
    with the same name.
    """
    if min(limits) < 1:
        raise ValueError("each limit must be at least 1")

    def clamp_size(name: str) -> Column:
        return greatest(quoted_col(name).cast("long"), lit(0))

    row_hash = xxhash64(*map(quoted_col, key))
    wrapped = wrap_rows(
        examples,
        hash=row_hash,
        tokens=clamp_size(tokens_col),
        loss=clamp_size(loss_tokens_col),
    )
    rows = materialize(wrapped)
    num_pools = max(math.ceil(rows.count() / pool_examples), 1)
    pooled = salt_skewed_hashes(rows, "hash", pool_examples)
    pooled = pooled.withColumn("pool", pmod("hash", lit(num_pools)))
    ship_library(examples.sparkSession)
    schema = StructType(
        [rows.schema["row"], *StructType.fromDDL("sequence_id long, offset long")]
    )
    packed = pooled.groupBy("pool").applyInArrow(
        lambda pool: _pack_pool(pool, limits), schema
    )
    return unwrap_rows(packed, sequence_id=col("sequence_id"), offset=col("offset"))


def build_sequences(
    packed_chunks: DataFrame, pad_id: int, length: int = SequenceLimits().tokens
) -> DataFrame:
    """Concatenate packed chunks into rows of `sequence_id`, `input_ids` and `segment_lengths`.

    A sequence is padded to `length`, unless its own length is a power of two.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    sequences = (
        packed_chunks.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(sorted_chunks)
    )
    pad_udf = make_arrow_udf(
        packed_chunks.sparkSession, _padded_ids, "array<int>", pad_id, length
    )
    return sequences.select(
        "sequence_id",
        pad_udf(col("pieces.ids")).alias("input_ids"),
        col("pieces.length").alias("segment_lengths"),
    )


def assign_sequences(
    demands: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence and offset of each (tokens, segments, loss tokens) row; -1 if oversized.

    The plain dot product picks large examples first, which can leave only small ones for the last
    sequences. Unless it reaches the lower bound on the sequence count, packing is retried with
    demands normalized to unit vectors and the better result is used.
    """
    assignments = np.full((2, len(demands)), -1)
    fits = (demands <= limits).all(axis=1)
    if fits.any():
        candidates = [_pack_greedily(demands[fits], limits, by_direction=False)]
        if (
            candidates[0][0].max() + 1
            > np.ceil(demands[fits].sum(axis=0) / limits).max()
        ):
            candidates.append(_pack_greedily(demands[fits], limits, by_direction=True))
        assignments[:, fits] = min(candidates, key=lambda packing: packing[0].max())
    return assignments[0], assignments[1]


def _pack_greedily(
    demands: np.ndarray, limits: SequenceLimits, by_direction: bool
) -> np.ndarray:
    capacity = np.array(limits)
    # Examples with equal demands are interchangeable, so group them and score each group once.
    group_demands, group_ids, pending = np.unique(
        demands, axis=0, return_inverse=True, return_counts=True
    )
    queue = np.argsort(group_ids, kind="stable")
    group_ends = np.cumsum(pending)
    normalized_demands = group_demands / capacity
    if by_direction:
        normalized_demands /= np.linalg.norm(normalized_demands, axis=1, keepdims=True)
    demands_by_limit = np.ascontiguousarray(group_demands.T)

    assignments = np.empty((2, len(demands)), np.int64)
    sequence = -1
    free_capacity = np.zeros_like(capacity)
    for _ in demands:
        fits = (pending > 0) & (demands_by_limit <= free_capacity[:, None]).all(axis=0)
        if not fits.any():
            sequence = sequence + 1
            free_capacity = capacity
            fits = pending > 0
            # Weight the bottleneck limit for the pending examples far more than the others.
            weighted_demands = (
                normalized_demands
                * (demands_by_limit @ pending / capacity) ** 4
                / capacity
            )
        group = np.where(fits, weighted_demands @ free_capacity, -1).argmax()
        assignments[:, queue[group_ends[group] - pending[group]]] = (
            sequence,
            limits.tokens - free_capacity[0],
        )
        pending[group] -= 1
        free_capacity = free_capacity - group_demands[group]
    return assignments


def _pack_pool(pool: pa.Table, limits: SequenceLimits) -> pa.Table:
    pool = pool.take(
        np.lexsort([pool[name].to_numpy() for name in ("loss", "tokens", "hash")])
    )
    demands = np.column_stack(
        [pool["tokens"], np.ones(len(pool), np.int64), pool["loss"]]
    )
    sequences, offsets = assign_sequences(demands, limits)
    base_id = pool["pool"][0].as_py() << 32
    return pa.table(
        {
            "row": pool["row"],
            "sequence_id": pa.array(base_id + sequences, mask=sequences < 0),
            "offset": pa.array(offsets, mask=sequences < 0),
        }
    )


def _chunk_batches(
    batches: Batches, vocabulary: Broadcast[Vocabulary], end_id: int, max_tokens: int
) -> Batches:
    encoder = get_worker_encoder(vocabulary.value)
    for batch in batches:
        for rows, texts in iter_text_blocks(batch["text"], BLOCK_BYTES):
            encoded = encoder.text_ids(texts)
            offsets = encoded.offsets // ID_TYPE.itemsize
            ids = np.insert(encoded.data.view(ID_TYPE), offsets[1:], end_id)
            doc_tokens = np.diff(offsets) + 1
            chunk_counts = -(-doc_tokens // max_tokens)
            doc_indices = np.repeat(np.arange(len(texts)), chunk_counts)
            start = (
                concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * max_tokens
            )
            length = np.minimum(doc_tokens[doc_indices] - start, max_tokens)
            chunk_token_ids = TextBuffer(
                ids.view(np.uint8), lengths_to_offsets(length) * ID_TYPE.itemsize
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows].take(doc_indices),
                    "start": start,
                    "length": length,
                    "ids": chunk_token_ids.arrow().cast(pa.binary()),
                    "doc_tokens": doc_tokens[doc_indices],
                    "loss_tokens": length - 1,
                }
            )


def _padded_ids(sequences: pa.Array, pad_id: int, length: int) -> pa.Array:
    chunks = TextBuffer.of(sequences.flatten())
    token_counts = (
        np.diff(chunks.offsets[lengths_to_offsets(sequences.value_lengths())])
        // ID_TYPE.itemsize
    )
    offsets = lengths_to_offsets(
        np.where(
            np.bitwise_count(token_counts) == 1,
            token_counts,
            np.maximum(token_counts, length),
        )
    )
    ids = np.full(offsets[-1], pad_id, np.int32)
    ids[concat_ranges(offsets[:-1], token_counts)] = chunks.data.view(ID_TYPE)
    return pa.ListArray.from_arrays(offsets, ids)
