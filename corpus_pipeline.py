"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`. All but the last preserve the input columns, and each
result is materialized as Parquet in the shared directory before the next stage reads it. Null and
duplicate IDs, null sources and extra columns pass through. Empty input produces no chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from smeltery.llm.language_id import UNDETERMINED
from smeltery.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from smeltery.llm.queries import (
    SOURCE_WEIGHTS,
    pack_document_chunks,
    read_table,
    with_languages,
)
from smeltery.llm.rows import alias_passthrough_columns, word_count
from smeltery.llm.simhash import drop_near_duplicates
from smeltery.llm.suffix_dedup import remove_duplicate_substrings
from smeltery.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language is undetermined or ambiguous.

    Documents whose text is null or has no letters are dropped. A `lang` label is optional per
    document, but if none is labeled there is no training data and all documents are dropped.
    """
    docs, original_columns = alias_passthrough_columns(docs, DOCUMENT_COLUMNS)
    is_identified = (col("lang_pred") != UNDETERMINED) & ~col("ambiguous")
    return with_languages(docs).filter(is_identified).select(original_columns)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping a single document with the lowest ID from each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and drop documents left blank as a result.

    `n_chars` is recomputed for modified documents. Documents without duplicate substrings are
    unchanged, including those with null text.
    """
    docs, original_columns = alias_passthrough_columns(docs, DOCUMENT_COLUMNS)
    is_modified = size("removed_spans") > 0
    cleaned_df = remove_duplicate_substrings(docs, min_bytes=200).withColumns(
        {
            "text": when(is_modified, col("kept_text")).otherwise(col("text")),
            "n_chars": when(is_modified, length("kept_text")).otherwise(col("n_chars")),
        }
    )
    return cleaned_df.filter(~is_modified | col("text").rlike(r"\S")).select(
        original_columns
    )


def resample_by_source_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample and upsample documents so per-source word counts match the source weights.

    Weights 1, 2 and 3 are assigned to sources round-robin. Upsampled copies keep the original ID.
    Documents with no words are kept exactly once.
    """
    docs, original_columns = alias_passthrough_columns(docs, DOCUMENT_COLUMNS)
    weights = assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    mixed_df = mix_sources(docs, weights, word_count("text"), key=("doc_id", "text"))
    return explode_copies(mixed_df).select(original_columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of all documents, including upsampled copies, into 2,048-token sequences."""
    return pack_document_chunks(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("simhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", resample_by_source_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
