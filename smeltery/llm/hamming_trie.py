"""Hamming-distance similarity self-join of 64-bit fingerprints using binary tries.

The bits are split into `max_distance + 1` blocks, so by the pigeonhole principle two fingerprints
within that distance match on at least one block. Each block is the prefix of its own trie, and each
subtree under a prefix is self-joined in a single task. Oversized subtrees are split recursively on
their remaining bits, so no pair is missed and task size stays bounded as the data grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, map_from_arrays, struct

from smeltery.llm.batches import (
    group_bounds,
    lengths_to_offsets,
    align_batches_to_groups,
)
from smeltery.llm.workers import Batches, map_batches
from smeltery.operators.joins import lookup
from smeltery.operators.merge import union_all
from smeltery.scratch import materialize

BITS = 64

_SUBTREE_KEYS = ["mask", "head"]
_NODE_PAIR_BATCH_SIZE = 1 << 14


def find_spanning_edges(
    fingerprints_df: DataFrame, max_distance: int, max_subtree_leaves: int
) -> DataFrame:
    """Return (`left`, `right`) edges connecting distinct `fingerprint` values into clusters.

    The edges form the same connected components as all pairs within `max_distance`. Instead of
    emitting every pair, a subtree links each leaf to its component's root, so it produces fewer
    edges than it has leaves.
    """
    if not 0 <= max_distance < max_subtree_leaves.bit_length():
        raise ValueError(
            "a subtree must be able to hold 2 ** max_distance fingerprints"
        )
    subtrees_df = _assign_subtrees(fingerprints_df, max_distance, max_subtree_leaves)
    leaves_df = subtrees_df.select("subtree.*", "fingerprint")
    sorted_df = leaves_df.repartition(*_SUBTREE_KEYS).sortWithinPartitions(
        *_SUBTREE_KEYS, "fingerprint"
    )
    return map_batches(sorted_df, _link_subtrees, "left long, right long", max_distance)


def find_close_pairs(
    leaves: np.ndarray, bounds: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for leaves in the same subtree within `max_distance` bits.

    Leaves must be unsigned, and distinct and ascending between consecutive `bounds`, so each trie
    node is an index range. Node pairs descend together; differing branches add 1 to the distance.
    """
    bit_prefix_sums = [
        lengths_to_offsets(leaves >> bit & 1).astype(np.int32) for bit in range(BITS)
    ]
    low, high = bounds[:-1], bounds[1:]
    stack = [(BITS - 1, np.array([low, high, low, high, np.zeros_like(low)], np.int32))]
    while stack:
        bit, pairs = stack.pop()
        # When both nodes hold a single leaf, compute the distance directly instead of descending.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left = pairs[0, is_leaf_pair]
        right = pairs[2, is_leaf_pair]
        is_match = (left != right) & (
            np.bitwise_count(leaves[left] ^ leaves[right]) <= max_distance
        )
        yield left[is_match], right[is_match]
        children = _child_pairs(
            pairs[:, ~is_leaf_pair], bit_prefix_sums[bit], max_distance
        )
        for start in range(0, children.shape[1], _NODE_PAIR_BATCH_SIZE):
            stack.append((bit - 1, children[:, start : start + _NODE_PAIR_BATCH_SIZE]))


def _child_pairs(
    pairs: np.ndarray, bit_prefix_sums: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return child pairs, pruning empty nodes, symmetric duplicates and pairs too far apart."""

    def split_nodes(
        low: np.ndarray, high: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        split_idx = high - (bit_prefix_sums[high] - bit_prefix_sums[low])
        return [(low, split_idx), (split_idx, high)]

    left, right, distances = split_nodes(*pairs[:2]), split_nodes(*pairs[2:4]), pairs[4]
    children = np.hstack(
        [[*left[a], *right[b], distances + (a ^ b)] for a in (0, 1) for b in (0, 1)]
    )
    left_low, left_high, right_low, right_high, distances = children
    non_empty = (left_low < left_high) & (right_low < right_high)
    return children[
        :, non_empty & (left_low <= right_low) & (distances <= max_distance)
    ]


def _assign_subtrees(
    fingerprints_df: DataFrame, max_distance: int, max_subtree_leaves: int
) -> DataFrame:
    """Return one row per fingerprint and `subtree` (a mask of the shared bits and their value)."""
    pending_df = fingerprints_df.withColumn("mask", lit(0))
    masks = [0]
    completed_dfs = []
    while True:
        prefix_col = col("fingerprint").bitwiseAND(col("mask")).alias("head")
        exploded_df = pending_df.withColumn(
            "mask", explode(_extend_masks(masks, max_distance + 1))
        )
        assigned_df = exploded_df.select(
            struct("mask", prefix_col).alias("subtree"), "fingerprint"
        )
        if completed_dfs:
            assigned_df = materialize(assigned_df.distinct())
        sizes_df = assigned_df.groupBy("subtree").count()
        oversized_df = materialize(
            sizes_df.filter(col("count") > max_subtree_leaves).select("subtree")
        )
        masks = [
            mask for (mask,) in oversized_df.select("subtree.mask").distinct().collect()
        ]
        if not masks:
            return union_all([*completed_dfs, assigned_df])
        completed_dfs.append(lookup(assigned_df, oversized_df, "subtree", "left_anti"))
        pending_df = lookup(assigned_df, oversized_df, "subtree", "left_semi").select(
            "subtree.mask", "fingerprint"
        )


def _extend_masks(masks: list[int], num_blocks: int) -> Column:
    """Return an array column of the row's `mask` extended with each block of its unset bits.

    The row's `mask` must be one of `masks`.
    """

    def extend_mask(mask: int) -> Column:
        bits = np.int64(1) << np.arange(BITS)
        blocks = np.array_split(bits[bits & mask == 0], num_blocks)
        return lit([mask | int(np.bitwise_or.reduce(block)) for block in blocks]).cast(
            "array<long>"
        )

    extensions_by_mask = map_from_arrays(
        lit(masks).cast("array<long>"), array(*map(extend_mask, masks))
    )
    return extensions_by_mask[col("mask")]


def _link_subtrees(batches: Batches, max_distance: int) -> Batches:
    for batch in align_batches_to_groups(batches, _SUBTREE_KEYS):
        fingerprints = batch["fingerprint"].to_numpy()
        # Flip the sign bit to map Spark's signed order to the trie's. Distances are unchanged.
        leaves = fingerprints.view(np.uint64) ^ np.uint64(1 << BITS - 1)
        roots = np.arange(len(leaves))
        for left, right in find_close_pairs(
            leaves, group_bounds(batch, _SUBTREE_KEYS), max_distance
        ):
            roots = _union_roots(roots, left, right)
        non_root = roots != np.arange(len(leaves))
        yield pa.record_batch(
            {"left": fingerprints[non_root], "right": fingerprints[roots[non_root]]}
        )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of each (`left`, `right`) pair and return every leaf's root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
