"""Checksums to verify that formatted conversations have every turn and the correct loss mask."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from smeltery.llm.chat import (
    INSTRUCT,
    SORT_KEYS,
    SECTION_TURNS,
    ChatTemplate,
    format_conversations,
)
from smeltery.llm.workers import Batches, map_batches

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def compute_conversation_digests(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCT,
    section_turns: int = SECTION_TURNS,
) -> DataFrame:
    """Format conversations, parse them back, and return counts and SHA-256 digests for each.

    `turns_sha256` covers each turn's role and text, each followed by a line feed. `loss_sha256`
    and `loss_chars` cover the unescaped text under the loss mask. Lengths are in code points.
    Partial SHA-256 digests cannot be merged, so a long conversation streams through a single task.
    """
    formatted_df = format_conversations(turns_df, template, section_turns=section_turns)
    if not turns_df.where(col("turn") >= section_turns).isEmpty():
        formatted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
            *SORT_KEYS
        )
    parts_df = formatted_df.select("conv_id", "text", "loss_spans")
    return map_batches(
        parts_df, _digest_batches, from_arrow_schema(_DIGEST_SCHEMA), template
    )


def _digest_batches(batches: Batches, template: ChatTemplate) -> Batches:
    parts = (
        [cell.as_py() for cell in row]
        for batch in batches
        for row in zip(*batch.columns)
    )
    digests = (
        _digest(*conversation, template)
        for conversation in groupby(parts, itemgetter(0))
    )
    return (
        pa.RecordBatch.from_pylist(rows, _DIGEST_SCHEMA)
        for rows in batched(digests, 5_000)
    )


def _digest(conv_id: int | None, parts: Iterable[list], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for _, formatted, loss_spans in parts:
        counts["formatted_chars"] += len(formatted)
        for role, text in template.read(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        encoded = formatted.encode()
        for span in loss_spans:
            loss_text = template.unescape(encoded[span["start"] : span["end"]].decode())
            loss_hash.update(loss_text.encode())
            counts["loss_chars"] += len(loss_text)
    checksums = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id} | counts | checksums
