"""Exact substring deduplication using a suffix array built with prefix-free parsing.

Two suffixes with a common prefix of `min_bytes` have the same first trigger. The corpus suffix
array can therefore be partitioned into one bucket per trigger, each processed independently:

1. Texts are parsed into phrases, and only their fingerprints are shuffled by trigger. A bucket with
   one member has no duplicates. Members followed by the same run of phrases match in full, so
   exact duplicates need no sorting.
2. For buckets with several distinct runs, one excerpt per run is fetched. The suffix arrays of the
   excerpts' dictionary and parse give the corpus suffix order, in which duplicates are adjacent.
3. Duplicate positions are grouped by document and merged into spans.

No step has a hot key. In step 1, each block of texts resolves its duplicates locally and emits one
row per trigger. In step 2, large buckets are sorted in slices, and distinct substrings are then
compared across slices. A false positive requires a collision on 128 fingerprint bits, or on 64
bits within one bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    isnull,
    lag,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from smeltery.llm.batches import (
    TextBuffer,
    split_by_weight,
    key_change_mask,
    group_bounds,
    segment_sums,
    iter_text_blocks,
    align_batches_to_groups,
)
from smeltery.llm.prefix_free import HASHED_BYTES, parse, suffix_order
from smeltery.llm.rows import alias_passthrough_columns, utf8_bytes
from smeltery.llm.workers import Batches, make_arrow_udf, map_batches
from smeltery.operators.joins import lookup
from smeltery.scratch import materialize

_BLOCK_BYTES = 2 << 20
_MAX_RANGE_LENGTH = 4_096

# A range is `count` consecutive suffixes starting at byte offset `first` of a document.
_DOCUMENT_KEYS = ["id_hash", "text_hash"]
_RANGE_COLUMNS = [*_DOCUMENT_KEYS, "first", "count"]
_RANGE_SCHEMA = "id_hash int, text_hash long, first int, count int"

# State of a range after the block-local pass: unresolved, known duplicate, or needs sorting.
_OPEN, _REPEATED, _TO_SORT = range(3)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    doc_id: str = "doc_id",
    text: str = "text",
    slice_suffixes: int = 40_000,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches never cross document boundaries. Three columns are added: `removed_spans`, the maximal
    removed spans as `start` and `end` byte offsets; `kept_bytes`, the remaining bytes; and
    `kept_text`, the remaining text without any partial UTF-8 characters left at span boundaries.

    Null text is treated as empty, and long texts are not truncated. Ids are only used to distribute
    work and may be null or duplicated; a duplicate row counts as a second occurrence. Empty input
    returns an empty result. Input columns pass through unless an added column of the same name
    replaces them. `slice_suffixes` sets how many suffixes a task sorts at a time and does not
    affect the result.
    """
    if min_bytes <= HASHED_BYTES:
        raise ValueError(f"min_bytes must be greater than {HASHED_BYTES}")
    aliased_df, restore_exprs = alias_passthrough_columns(docs)
    id_alias, text_alias = (
        aliased_df.columns[docs.columns.index(name)] for name in (doc_id, text)
    )
    # Both joins below use all of `keyed_df`, so Spark reuses a single shuffle of the texts.
    keyed_df = aliased_df.withColumns(
        {"id_hash": F.hash(id_alias), "text_hash": xxhash64(text_alias)}
    )
    texts = keyed_df.select(*_DOCUMENT_KEYS, utf8_bytes(text_alias).alias("text"))
    candidates_df = materialize(_compare_runs(texts, min_bytes))
    to_sort_df = _assign_slices(
        candidates_df.filter("to_sort").select(*_RANGE_COLUMNS, "trigger"),
        slice_suffixes,
    )
    excerpts_df = _attach_excerpts(keyed_df, text_alias, to_sort_df, min_bytes)
    duplicates_df = candidates_df.filter("repeated").select(*_RANGE_COLUMNS)
    duplicates_df = duplicates_df.unionByName(
        _sort_buckets(excerpts_df, min_bytes, slice_suffixes)
    )

    spans = coalesce("spans", array())

    def remove_spans(function: Callable[..., pa.Array], return_type: str) -> Column:
        # Marked nondeterministic so that filter pushdown does not evaluate the UDF a second time.
        removal_udf = make_arrow_udf(
            docs.sparkSession, function, return_type
        ).asNondeterministic()
        return removal_udf(utf8_bytes(text_alias), spans)

    output_cols = {
        "removed_spans": spans,
        "kept_bytes": remove_spans(_kept_bytes, "binary"),
        "kept_text": remove_spans(_kept_text, "string"),
    }
    return keyed_df.join(
        _merge_spans(duplicates_df, min_bytes), _DOCUMENT_KEYS, "left"
    ).select(
        *(
            column
            for name, column in zip(docs.columns, restore_exprs)
            if name.lower() not in output_cols
        ),
        *(column.alias(name) for name, column in output_cols.items()),
    )


def _compare_runs(texts: DataFrame, depth: int) -> DataFrame:
    """Compare run fingerprints and return the ranges flagged as `repeated` or `to_sort`."""
    schema = f"{_RANGE_SCHEMA}, state byte, trigger long, run long"
    is_unresolved = col("state") == _OPEN
    # Ranges already classified by their block need no comparison, so salt them to avoid skew.
    salt = when(~is_unresolved, F.hash(*_RANGE_COLUMNS))
    bucket_window = Window.partitionBy("trigger", salt).orderBy("run")
    matches_prev, matches_next = (
        col("run") == lag("run", offset).over(bucket_window) for offset in (1, -1)
    )
    # Sorting co-locates duplicates in a block and keeps blocks deterministic across task retries.
    sorted_df = texts.sortWithinPartitions("text_hash", "id_hash")
    compared_df = map_batches(sorted_df, _parse_blocks, schema, depth).withColumns(
        {"same_before": matches_prev, "same_after": matches_next}
    )
    return compared_df.selectExpr(
        *_RANGE_COLUMNS,
        "trigger",
        f"state = {_REPEATED} OR state = {_OPEN} AND (same_before OR same_after) AS repeated",
        f"state = {_TO_SORT} OR state = {_OPEN} AND NOT (same_before AND same_after) AS to_sort",
    ).filter("count > 0 AND (repeated OR to_sort)")


def _assign_slices(ranges_df: DataFrame, slice_suffixes: int) -> DataFrame:
    """Assign each range to a `slice` of its bucket for sorting, or null if the bucket is unsplit."""
    num_slices = ceil(F.sum("count") / slice_suffixes).alias("slices")
    large_buckets_df = materialize(
        ranges_df.groupBy("trigger").agg(num_slices).filter("slices > 1")
    )
    joined_df = lookup(ranges_df, large_buckets_df, "trigger")
    return joined_df.withColumn(
        "slice", pmod(xxhash64(*_RANGE_COLUMNS), "slices")
    ).drop("slices")


def _attach_excerpts(
    keyed_df: DataFrame, text: str, ranges_df: DataFrame, depth: int
) -> DataFrame:
    """Add to each range the `excerpt` of text needed to compare its suffixes."""
    doc_ranges = collect_set(struct("first", "count", "trigger", "slice")).alias(
        "wanted"
    )
    texts = keyed_df.join(
        ranges_df.groupBy(_DOCUMENT_KEYS).agg(doc_ranges), _DOCUMENT_KEYS
    )
    schema = f"{_RANGE_SCHEMA}, trigger long, slice long, excerpt binary"
    return map_batches(texts, _extract_excerpts, schema, text, depth)


def _sort_buckets(excerpts_df: DataFrame, depth: int, slice_suffixes: int) -> DataFrame:
    """Sort each bucket's suffixes and return the ranges duplicated within or across slices."""
    buckets_df = excerpts_df.repartition("trigger", "slice").sortWithinPartitions(
        "trigger", "slice"
    )
    schema = f"{_RANGE_SCHEMA}, name binary"
    candidates_df = map_batches(
        buckets_df, _find_neighbours, schema, depth, slice_suffixes
    )
    digest_window = Window.partitionBy(
        "name", when(isnull("name"), F.hash(*_RANGE_COLUMNS))
    )
    counts_df = candidates_df.withColumn("slices", F.count("*").over(digest_window))
    return counts_df.filter("name IS NULL OR slices > 1").select(*_RANGE_COLUMNS)


def _merge_spans(duplicates_df: DataFrame, depth: int) -> DataFrame:
    """Return one row per document with the maximal `spans` covered by its duplicate substrings."""
    doc_window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicates_df.selectExpr(
            *_DOCUMENT_KEYS, "first AS start", f"first + count + {depth - 1} AS end"
        )
        .withColumn("opens", col("start") > prev_max_end)
        .withColumn("span", count_if("opens").over(doc_window))
        .groupBy(*_DOCUMENT_KEYS, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(_DOCUMENT_KEYS)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _build_range_batch(
    docs: pa.RecordBatch,
    doc_idx: np.ndarray,
    first: np.ndarray,
    count: np.ndarray,
    **extra_cols: object,
) -> pa.RecordBatch:
    key_cols = {name: docs[name].take(doc_idx) for name in _DOCUMENT_KEYS}
    range_cols = {"first": first.astype(np.int32), "count": count.astype(np.int32)}
    return pa.record_batch(key_cols | range_cols | extra_cols)


def _merge_ranges(
    first: np.ndarray, count: np.ndarray, keys: list[np.ndarray], gap: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted ranges that have equal keys and are at most `gap` apart.

    For each merged range, return the index of its first input range and its suffix count.
    """
    end = first + count
    is_start = key_change_mask(*keys) | (first > np.roll(end, 1) + gap)
    return np.flatnonzero(is_start), end[np.roll(is_start, -1)] - first[is_start]


def _parse_blocks(batches: Batches, depth: int) -> Batches:
    for batch in batches:
        for rows, texts in iter_text_blocks(batch["text"], _BLOCK_BYTES):
            yield from _parse_block(batch[rows], texts, depth)


def _parse_block(docs: pa.RecordBatch, texts: TextBuffer, depth: int) -> Batches:
    """Classify ranges using only this block's phrases, and emit one `_OPEN` row per trigger."""
    parsed = parse(texts, depth)
    phrases = np.flatnonzero(parsed.owned)
    trigger = parsed.trigger_names(phrases)
    run = parsed.run_names(phrases)
    doc_idx = parsed.owner[phrases]
    count = parsed.owned[phrases]
    first = parsed.start[phrases] - texts.offsets[doc_idx]

    def build_batch(
        state: int, indices: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        states = np.full(len(indices), state, np.int8)
        fingerprints = {
            "trigger": trigger[indices],
            "run": np.where(counts > 0, run[indices], 0),
        }
        return _build_range_batch(
            docs, doc_idx[indices], first[indices], counts, state=states, **fingerprints
        )

    order = np.lexsort((run, trigger))
    is_new_run = key_change_mask(trigger[order], run[order])
    duplicates = np.sort(order[~(is_new_run & np.roll(is_new_run, -1))])
    start_idx, counts = _merge_ranges(
        first[duplicates], count[duplicates], [doc_idx[duplicates]]
    )
    yield build_batch(_REPEATED, duplicates[start_idx], counts)

    # A trigger with several runs emits an empty sentinel row that matches no other block's real run.
    distinct = order[is_new_run]
    is_new_trigger = key_change_mask(trigger[distinct])
    has_single_run = is_new_trigger & np.roll(is_new_trigger, -1)
    yield build_batch(
        _OPEN,
        distinct[is_new_trigger],
        (count[distinct] * has_single_run)[is_new_trigger],
    )

    # Periodic text hits the same trigger every few bytes, so merge those phrases into one excerpt.
    to_sort = distinct[~has_single_run]
    to_sort = to_sort[np.lexsort((to_sort, trigger[to_sort]))]
    keys = [trigger[to_sort], doc_idx[to_sort], first[to_sort] // _MAX_RANGE_LENGTH]
    start_idx, counts = _merge_ranges(first[to_sort], count[to_sort], keys, gap=depth)
    yield build_batch(_TO_SORT, to_sort[start_idx], counts)


def _extract_excerpts(batches: Batches, text: str, depth: int) -> Batches:
    for batch in batches:
        keys = np.stack([batch[name].to_numpy() for name in _DOCUMENT_KEYS], axis=1)
        unique_doc_idx = np.unique(keys, axis=0, return_index=True)[1]
        doc_ranges = batch["wanted"].take(unique_doc_idx)
        range_doc_idx = unique_doc_idx[doc_ranges.value_parent_indices().to_numpy()]
        ranges = doc_ranges.flatten()
        texts = TextBuffer.of(batch[text])
        for rows in split_by_weight(
            ranges.field("count").to_numpy() + depth, _BLOCK_BYTES
        ):
            first, count, trigger, slices = ranges[rows].flatten()
            doc_idx = range_doc_idx[rows]
            first = first.to_numpy()
            count = count.to_numpy()
            starts = texts.offsets[doc_idx] + first
            bounds = zip(starts.tolist(), (starts + count + depth - 1).tolist())
            excerpts = pa.array(
                [texts.data[start:end].tobytes() for start, end in bounds]
            )
            yield _build_range_batch(
                batch,
                doc_idx,
                first,
                count,
                trigger=trigger,
                slice=slices,
                excerpt=excerpts,
            )


def _find_neighbours(batches: Batches, depth: int, slice_suffixes: int) -> Batches:
    keys = ["trigger", "slice"]
    for batch in align_batches_to_groups(batches, keys):
        bounds = group_bounds(batch, keys)
        for groups in split_by_weight(
            segment_sums(batch["count"].to_numpy(), bounds), slice_suffixes
        ):
            yield from _sort_excerpts(
                batch[bounds[groups.start] : bounds[groups.stop]], depth
            )


def _sort_excerpts(excerpts: pa.RecordBatch, depth: int) -> Batches:
    """Sort the suffixes of complete buckets or slices and yield their duplicate ranges.

    Also yield a digest (`name`) of each distinct substring in a slice, for matching across slices.
    """
    texts = TextBuffer.of(excerpts["excerpt"])
    parsed = parse(texts, depth)
    phrases = np.flatnonzero(parsed.owned)
    buckets = excerpts["trigger"].to_numpy()[parsed.owner[phrases]]
    positions, matches_prev = suffix_order(
        parsed, phrases[parsed.trigger_names(phrases) == buckets]
    )

    def offsets_to_ranges(
        offsets: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        excerpt_idx = np.searchsorted(texts.offsets, offsets, "right") - 1
        first = (
            excerpts["first"].to_numpy()[excerpt_idx]
            + offsets
            - texts.offsets[excerpt_idx]
        )
        return excerpt_idx, first, np.ones_like(offsets)

    excerpt_idx, first, count = offsets_to_ranges(
        np.sort(positions[matches_prev | np.roll(matches_prev, -1)])
    )
    start_idx, counts = _merge_ranges(first, count, [excerpt_idx])
    null_digests = pa.nulls(len(start_idx), pa.binary())
    yield _build_range_batch(
        excerpts, excerpt_idx[start_idx], first[start_idx], counts, name=null_digests
    )

    is_sliced = np.repeat(np.asarray(excerpts["slice"].is_valid()), texts.lengths)
    distinct_starts = positions[is_sliced[positions] & ~matches_prev]
    content = texts.data.tobytes()
    digests = [
        xxh3_128_digest(content[start : start + depth])
        for start in distinct_starts.tolist()
    ]
    yield _build_range_batch(
        excerpts,
        *offsets_to_ranges(distinct_starts),
        name=pa.array(digests, pa.binary()),
    )


def _kept_parts(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    for text, removed_spans in zip(texts, spans.to_pylist()):
        content = text.as_py()
        starts = [0, *(span["end"] for span in removed_spans)]
        ends = [*(span["start"] for span in removed_spans), len(content)]
        yield [content[start:end] for start, end in zip(starts, ends)]


def _kept_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(map(b"".join, _kept_parts(texts, spans)), pa.binary())


def _kept_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def join_valid_utf8(parts: list[bytes]) -> bytes:
        return "".join(part.decode(errors="ignore") for part in parts).encode()

    return pa.array(map(join_valid_utf8, _kept_parts(texts, spans)), pa.string())
