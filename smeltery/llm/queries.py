"""Queries that run each corpus operator on a full table, as functions of `(spark, data_dir)`.

`data_dir` contains `<table>.parquet` for these tables:

- `documents`: doc_id, text, lang, source, n_chars
- `labels`: doc_id, quality (1 for good, 0 for bad), for a subset of the documents
- `pages`: page_id, url, html
- `embeddings`: vec_id, embedding

Where an operator's full output is as large as its input, the query returns sizes and checksums.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, sha2, size

from smeltery.llm.language_id import identify_languages, train_language_model
from smeltery.llm.mixing import assign_cyclic_weights, mix_sources
from smeltery.llm.packing import chunk_documents, pack_examples
from smeltery.llm.pretokens import Vocabulary
from smeltery.llm.quality import score_quality, train_quality_model
from smeltery.llm.rows import utf8_bytes, word_count
from smeltery.llm.simhash import near_duplicate_groups
from smeltery.llm.suffix_dedup import remove_duplicate_substrings
from smeltery.llm.token_counts import count_tokens
from smeltery.llm.top_k import quantize, top_inner_products
from smeltery.llm.warc import (
    ORIGINAL_PAGE_ID_FIELD,
    PAGE_ID_FIELD,
    read_warc,
    write_warc,
)
from smeltery.scratch import materialize, create_scratch_dir

SOURCE_WEIGHTS = (1, 2, 3)
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4_096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the 25% of documents held out of language model training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def with_languages(docs: DataFrame) -> DataFrame:
    """Add language predictions to all documents, using a model fitted on the training split."""
    return identify_languages(docs, train_language_model(docs.filter(~held_out())))


def pack_document_chunks(docs: DataFrame) -> DataFrame:
    """Chunk and pack documents, returning each chunk's position and a checksum of its token ids."""
    chunks_df = chunk_documents(
        docs, Vocabulary.load(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    checksums_df = chunks_df.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
    return pack_examples(checksums_df, key=checksums_df.columns).drop("loss_tokens")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out of training."""
    predictions_df = with_languages(read_table(spark, data_dir, "documents"))
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each record's metadata."""
    warc_dir = create_scratch_dir(spark)
    write_warc(read_table(spark, data_dir, "pages"), warc_dir, datetime.now(UTC))
    return read_warc(spark, warc_dir).select(
        col("fields")[PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("fields")[ORIGINAL_PAGE_ID_FIELD.lower()].cast("long").alias("refers_to"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicated 200-byte substrings and checksum the remainder."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_duplicate_substrings(docs).select(
        "doc_id",
        length(utf8_bytes("text")).cast("long").alias("n_bytes"),
        (length(utf8_bytes("text")) - length("kept_bytes"))
        .cast("long")
        .alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules and model."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return score_quality(docs, model).select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and its near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 inner-product matches for each embedding whose id is divisible by 100."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    quantized_df = embeddings_df.select(
        "vec_id", quantize("embedding", 1_024).alias("embedding")
    )
    return top_inner_products(
        quantized_df.filter(col("vec_id") % 100 == 0), quantized_df
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk all documents and pack the chunks into sequences of at most 2,048 tokens."""
    return pack_document_chunks(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document, with source weights cycling through 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    sizes_df = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    mixed_df = mix_sources(
        sizes_df, assign_cyclic_weights(sizes_df, SOURCE_WEIGHTS), col("size")
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds 4,096 tokens."""
    docs = read_table(spark, data_dir, "documents")
    counts_df = count_tokens(docs, Vocabulary.load(COUNTING_TOKENIZER))
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)
