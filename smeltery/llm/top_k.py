"""Exact top-k maximum inner product search over integer vectors.

Candidates are scanned in descending norm order, and a query terminates early once no remaining
candidate can reach its k-th best score. After an SVD rotation, the leading components account for
most of an inner product, and the Cauchy-Schwarz inequality bounds the rest; only pairs that pass
this bound are fully scored (Li et al., "FEXIPRO", 2017). Floating-point arithmetic is used only
for pruning, with a margin for rounding error. Scores are exact integers.

Queries are partitioned into blocks and candidates into shards, both of bounded size, and each task
searches one (block, shard) tile. Nothing is broadcast or collected.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from smeltery.llm.rows import quoted_col, salt_skewed_hashes
from smeltery.llm.workers import ship_library
from smeltery.scratch import materialize

_HEAD_ENERGY = 0.9
_ROUNDING_MARGIN = 1e-9
_QUERY_BATCH_SIZE = 256
_CANDIDATE_BATCH_SIZE = 2_048
_COMPONENT_BATCH_SIZE = 1 << 20
# Just under 2 ** 63: inner products of vectors with smaller squared norms cannot overflow a long.
_MAX_SQUARED_NORM = 9.2e18
_NO_SCORE = np.iinfo(np.int64).min


def quantize(vector_col: str, scale: int) -> Column:
    """Quantize each component to floor(scale * x), or null if null, non-finite or beyond int64."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < _MAX_SQUARED_NORM, floor(scaled))

    return transform(quoted_col(vector_col), quantize_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_self: bool = True,
    tile_components: int = 1 << 20,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Ranks start at 1 and ties are broken by ascending id. Rows are dropped if the id, the vector or
    any component is null, or if the squared norm overflows a long. Shorter vectors are zero-padded.
    Duplicate candidates are ranked individually, duplicate queries are deduplicated, and distinct
    queries sharing an id are ranked independently. An empty vector scores 0, other columns are
    ignored regardless of name, and the result is empty if either input is empty.

    `tile_components` controls the block and shard size and does not affect the result.
    """
    spark = candidates.sparkSession
    queries = materialize(_filter_valid_vectors(queries, id_col, vector_col).distinct())
    candidates = materialize(_filter_valid_vectors(candidates, id_col, vector_col))
    (n_queries, query_dim), (n_candidates, candidate_dim) = (
        df.agg(count("*"), F.max(F.size("vector"))).first()
        for df in (queries, candidates)
    )
    tile_rows = max(tile_components // max(query_dim or 1, candidate_dim or 1), 1)
    n_blocks = max(math.ceil(n_queries / tile_rows), 1)
    n_shards = math.ceil(
        max(n_candidates / tile_rows, spark.sparkContext.defaultParallelism / n_blocks)
    )

    def assign_tiles(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        return df.select(
            pmod("hash", lit(n_buckets)).cast("int").alias(bucket_col),
            explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_col),
            "*",
        )

    ship_library(spark)
    tiled_queries = assign_tiles(queries, "block", n_blocks, "shard", n_shards)
    candidates = salt_skewed_hashes(candidates, "hash", tile_rows)
    tiled_candidates = assign_tiles(candidates, "shard", n_shards, "block", n_blocks)
    matches = (
        tiled_queries.groupBy("block", "shard")
        .cogroup(tiled_candidates.groupBy("block", "shard"))
        .applyInArrow(
            lambda block, shard: _search_tile(block, shard, k, exclude_self),
            "query_id long, hash long, vec_id long, score long",
        )
    )
    rank_window = Window.partitionBy("query_id", "hash").orderBy(
        desc("score"), "vec_id"
    )
    ranked = matches.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return (
        df.select(
            quoted_col(id_col).cast("long").alias("id"),
            quoted_col(vector_col).cast("array<long>").alias("vector"),
        )
        .filter(isnotnull("id") & (squared_norm < _MAX_SQUARED_NORM))
        .withColumn("hash", xxhash64("id", "vector"))
    )


@dataclass(frozen=True)
class _Vectors:
    """Vectors sorted by descending norm.

    Each `sketch` row holds the leading rotated components followed by the norm of the rest, so the
    dot product of two sketches is a partial inner product plus an upper bound on the remainder.
    """

    rows: np.ndarray
    ids: np.ndarray
    exact: np.ndarray
    lengths: np.ndarray
    sketch: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, matrix: np.ndarray, rotation: np.ndarray, n_head: int
    ) -> _Vectors:
        norms = np.linalg.norm(matrix, axis=1)
        order = np.lexsort((ids, -norms))
        rotated = matrix[order] @ rotation
        sketch = np.column_stack(
            [rotated[:, :n_head], np.linalg.norm(rotated[:, n_head:], axis=1)]
        )
        return cls(order, ids[order], matrix[order], norms[order], sketch)


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    query_matrix, candidate_matrix = _to_padded_matrices(
        block["vector"], shard["vector"]
    )
    # The candidates lie in the span of these singular vectors, so inner products are preserved.
    _, sigma, rotation = np.linalg.svd(
        np.linalg.qr(candidate_matrix, mode="r"), full_matrices=False
    )
    n_head = 1 + int(
        np.searchsorted(np.cumsum(sigma**2), _HEAD_ENERGY * np.sum(sigma**2))
    )
    queries = _Vectors.of(block["id"].to_numpy(), query_matrix, rotation.T, n_head)
    candidates = _Vectors.of(
        shard["id"].to_numpy(), candidate_matrix, rotation.T, n_head
    )

    scores = np.full((len(block), k), _NO_SCORE)
    ids = np.zeros((len(block), k), np.int64)
    for start in range(0, len(block), _QUERY_BATCH_SIZE):
        active = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(block)))
        _scan(queries, active, candidates, scores, ids, exclude_self)
    has_score = scores != _NO_SCORE
    query_keys = block.select(["id", "hash"]).take(
        queries.rows[np.nonzero(has_score)[0]]
    )
    columns = [*query_keys.columns, ids[has_score], scores[has_score]]
    return pa.table(columns, ["query_id", "hash", "vec_id", "score"])


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to zero-padded matrices of equal width."""
    arrays = [column.combine_chunks() for column in columns]
    sizes = [vectors.value_lengths().to_numpy() for vectors in arrays]
    width = max(size.max(initial=1) for size in sizes)
    matrices = [np.zeros((len(size), width), np.int64) for size in sizes]
    for matrix, size, vectors in zip(matrices, sizes, arrays):
        matrix[np.arange(width) < size[:, None]] = vectors.flatten().to_numpy()
    return matrices


def _scan(
    queries: _Vectors,
    active: np.ndarray,
    candidates: _Vectors,
    scores: np.ndarray,
    ids: np.ndarray,
    exclude_self: bool,
) -> None:
    """Fill `scores` and `ids` in place with each `active` query's top k, by descending score."""
    start, k = 0, scores.shape[1]
    while start < len(candidates.ids) and len(active):
        # Start with small batches, because nothing can be pruned until k scores are known.
        end = start + min(max(start, k + 1), _CANDIDATE_BATCH_SIZE)
        norm_bound = queries.lengths[active] * candidates.lengths[start]
        threshold = scores[active, -1] - _ROUNDING_MARGIN * norm_bound
        active = active[norm_bound >= threshold]
        threshold = threshold[norm_bound >= threshold]
        sketch_bound = queries.sketch[active] @ candidates.sketch[start:end].T
        eligible = sketch_bound >= threshold[:, None]
        if exclude_self:
            eligible &= queries.ids[active, None] != candidates.ids[start:end]
        rows, columns = np.nonzero(eligible)
        step = max(_COMPONENT_BATCH_SIZE // queries.exact.shape[1], 1)
        for i in range(0, len(rows), step):
            query = active[rows[i : i + step]]
            candidate = start + columns[i : i + step]
            products = np.einsum(
                "ij,ij->i", queries.exact[query], candidates.exact[candidate]
            )
            mask = products >= scores[query, -1]
            _update_top_k(
                scores,
                ids,
                query[mask],
                products[mask],
                candidates.ids[candidate[mask]],
            )
        start = end


def _update_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    query_indices: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
) -> None:
    affected = np.unique(query_indices)
    k = scores.shape[1]
    all_queries = np.append(np.repeat(affected, k), query_indices)
    all_scores = np.append(scores[affected], new_scores)
    all_ids = np.append(ids[affected], new_ids)
    order = np.lexsort((all_ids, ~all_scores, all_queries))
    top_k = order[np.searchsorted(all_queries[order], affected)[:, None] + np.arange(k)]
    scores[affected], ids[affected] = all_scores[top_k], all_ids[top_k]
