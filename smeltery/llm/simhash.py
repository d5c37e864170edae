"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

The search reads texts once and never shuffles them. Fingerprints are deduplicated before the trie
join, so a group of exact duplicates takes a single leaf regardless of its size.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, struct, xxhash64
from xxhash import xxh64_intdigest

from smeltery.llm.hamming_trie import BITS, find_spanning_edges
from smeltery.llm.rows import quoted_col, unwrap_rows, utf8_bytes, wrap_rows
from smeltery.llm.workers import make_arrow_udf
from smeltery.operators.components import connected_components
from smeltery.operators.joins import lookup
from smeltery.scratch import materialize

SEED = 42

_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Return the unsigned fingerprint of the bits set in over half of a text's shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Each shingle's words are
    joined with spaces and hashed with XXH64; repeated shingles count every time. A text shorter
    than `shingle_words` forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
    subtree_leaves: int = 50_000,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (a signed long) and `component_id` for each row.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. `component_id`
    is the smallest id in the connected component, or null if all its ids are null. Null texts and
    texts with no words are connected through fingerprint 0. Sharing an id does not connect rows,
    and duplicate rows are all returned. Long texts are not truncated, other columns are ignored
    regardless of name, and empty input returns an empty result.

    `subtree_leaves` sets how many fingerprints a task joins at once and does not affect the result.
    """
    clustered_df = _with_representatives(
        docs, shingle_words, max_distance, doc_id, text, subtree_leaves
    )
    return clustered_df.selectExpr(
        "key.id AS doc_id", "fingerprint", "leader.id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
    subtree_leaves: int = 50_000,
) -> DataFrame:
    """Keep the row with the smallest id in each of the `near_duplicate_groups`.

    Null ids sort last and ties are broken by text hash. Rows with the same id and text are
    deduplicated to one. Columns are unchanged, and empty input returns an empty result.
    """
    clustered_df = _with_representatives(
        docs, shingle_words, max_distance, doc_id, text, subtree_leaves
    )
    key_counts_df = clustered_df.groupBy("key", expr("key = leader AS leads")).count()
    duplicate_keys_df = materialize(
        key_counts_df.filter("NOT leads OR count > 1").select("key", "leads")
    )
    keyed_df = wrap_rows(docs, key=_row_key(doc_id, text))
    deduped_df = lookup(
        keyed_df, duplicate_keys_df, "key", "left_anti", keys_like=clustered_df
    )
    tied_keys_df = duplicate_keys_df.filter("leads")
    if not tied_keys_df.isEmpty():
        tied_rows_df = lookup(
            keyed_df, tied_keys_df, "key", "left_semi", keys_like=clustered_df
        )
        deduped_df = deduped_df.unionByName(tied_rows_df.dropDuplicates(["key"]))
    return unwrap_rows(deduped_df)


def _row_key(doc_id: str, text: str) -> Column:
    """Build a sortable row key. The smallest key in a group identifies its representative."""
    return struct(
        quoted_col(doc_id).isNull().alias("no_id"),
        quoted_col(doc_id).alias("id"),
        xxhash64(quoted_col(text)).alias("text_hash"),
    )


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    values = (simhash(text.as_py(), shingle_words) for text in texts)
    return pa.array(np.fromiter(values, np.uint64, len(texts)).view(np.int64))


def _with_representatives(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    doc_id: str,
    text: str,
    subtree_leaves: int,
) -> DataFrame:
    """Return each row's `key` and `fingerprint`, with its component's smallest key as `leader`."""
    fingerprint_udf = make_arrow_udf(
        docs.sparkSession, _fingerprints, "long", shingle_words
    )
    key = _row_key(doc_id, text)
    fingerprints_df = materialize(
        docs.select(
            key.alias("key"), fingerprint_udf(utf8_bytes(text)).alias("fingerprint")
        )
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("key").alias("least"), count("*").alias("rows")
        )
    )
    edges_df = find_spanning_edges(
        distinct_df.select("fingerprint"), max_distance, subtree_leaves
    )
    components_df = connected_components(edges_df, "left", "right").withColumnRenamed(
        "node", "fingerprint"
    )
    duplicates_df = materialize(
        distinct_df.join(components_df, "fingerprint", "left")
        .filter("rows > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "least", "coalesce(component, fingerprint) AS component"
        )
    )
    representatives_df = duplicates_df.groupBy("component").agg(
        F.min("least").alias("leader")
    )
    mapping_df = materialize(
        lookup(duplicates_df, representatives_df, "component").select(
            "fingerprint", "leader"
        )
    )
    return lookup(fingerprints_df, mapping_df, "fingerprint").withColumn(
        "leader", coalesce("leader", "key")
    )
