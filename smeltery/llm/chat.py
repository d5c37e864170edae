"""Vectorised chat template formatting for training data.

Instead of concatenating strings per turn, offsets are computed from the header, content and footer
lengths of a whole batch, and NumPy scatters the bytes into a single Arrow output buffer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import floor, greatest, lit, make_valid_utf8, row_number
from pyspark.sql.types import StructType

from smeltery.llm.batches import (
    TextBuffer,
    group_bounds,
    lengths_to_offsets,
    concat_ranges,
    align_batches_to_groups,
)
from smeltery.llm.rows import quoted_col, utf8_bytes
from smeltery.llm.workers import Batches, map_batches

SECTION_TURNS = 4_096
SORT_KEYS = ["conv_id", "section", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """The markers (special tokens) that define a chat format.

    `turns` maps each standard role to its header and footer. For any other role, `other` holds the
    role name's prefix and suffix, followed by the footer.

    A marker inside a text is escaped by inserting a backslash after its first character, even if
    backslashes are already there. Escaping is reversible and leaves all other text unchanged.
    """

    begin: str
    turns: Mapping[str, tuple[str, str]]
    other: tuple[str, str, str]
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        reserved = {"\\", *(marker[:1] for marker in self.markers)}
        if any(
            len(m) < 2 or m[0] == "\\" or reserved & set(m[1:]) for m in self.markers
        ):
            raise ValueError(
                "a marker must open with a character that occurs inside no marker"
            )
        if any(
            marker.startswith(prefix)
            for marker, prefix in permutations(self.markers, 2)
        ):
            raise ValueError("no marker may open with another")
        headers = [
            self.begin,
            self.other[0],
            *(header for header, _ in self.turns.values()),
        ]
        if len(set(headers)) < len(headers):
            raise ValueError("each role needs a header of its own")

    @cached_property
    def markers(self) -> list[str]:
        return sorted(
            {self.begin, *self.other, *chain.from_iterable(self.turns.values())}
        )

    def escape(self, texts: pa.Array) -> pa.Array:
        """Escape all template markers in `texts`."""
        for prefix, suffixes in self._spellings:
            texts = pc.replace_substring_regex(
                texts, rf"({prefix})(\\*(?:{suffixes}))", r"\1\\\2"
            )
        return texts

    def unescape(self, text: str) -> str:
        """Reverse `escape` for a single string."""
        for prefix, suffixes in self._spellings:
            text = re.sub(rf"({prefix})\\(\\*(?:{suffixes}))", r"\1\2", text)
        return text

    def frame(self, role: str) -> tuple[str, str]:
        """Return the header and footer for a role."""
        if role in self.turns:
            return self.turns[role]
        role_prefix, role_suffix, footer = self.other
        return (
            f"{role_prefix}{self.escape(pa.array([role]))[0].as_py()}{role_suffix}",
            footer,
        )

    def read(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse a formatted conversation back into (role, text) pairs."""
        role_by_header = {header: role for role, (header, _) in self.turns.items()}
        marker_pattern = f"({'|'.join(map(re.escape, self.markers))})"
        segments = re.split(marker_pattern, formatted.removeprefix(self.begin))
        marker_text_pairs = zip(segments[1::2], segments[2::2])
        for header, text in marker_text_pairs:
            role = role_by_header.get(header)
            if role is None:
                role, text = self.unescape(text), next(marker_text_pairs)[1]
            next(marker_text_pairs)
            yield role, self.unescape(text)

    @cached_property
    def _spellings(self) -> list[tuple[str, str]]:
        """Regex pairs matching each distinct first character and the suffixes of its markers."""
        return [
            (
                re.escape(prefix),
                "|".join(re.escape(m[1:]) for m in self.markers if m[0] == prefix),
            )
            for prefix in sorted({marker[0] for marker in self.markers})
        ]


INSTRUCT = ChatTemplate(
    begin="<s>",
    turns={
        "system": ("[SYSTEM]", "[/SYSTEM]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[ANSWER]", "</s>"),
    },
    other=("[ROLE]", "[TURN]", "[/TURN]"),
)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCT,
    conv_id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    section_turns: int = SECTION_TURNS,
) -> DataFrame:
    """Format each conversation as a single `text`, with its loss mask as `loss_spans` byte ranges.

    The spans cover exactly the content of the template's loss roles. Turns are sorted by number
    (nulls first), then by role and text. Duplicate rows are kept, a null role or text is treated as
    empty, and rows with a null conversation ID form one conversation. Text is never truncated,
    other columns are ignored regardless of name, and empty input produces empty output.

    A typical conversation produces one row, with `section` and `part` both 0. To limit task skew,
    each range of `section_turns` turn numbers forms a separately formatted section, and a section
    with more rows than that is split into parts. Concatenating by section and part gives the full
    text. The parts of a section are contiguous and ordered in the output.
    """
    normalized_df = turns_df.select(
        quoted_col(conv_id_col).alias("conv_id"),
        floor(greatest(quoted_col(turn_col), lit(0)) / section_turns).alias("section"),
        quoted_col(turn_col).alias("turn"),
        make_valid_utf8(utf8_bytes(role_col).cast("string")).alias("role"),
        make_valid_utf8(utf8_bytes(text_col).cast("string")).alias("text"),
    )
    window = Window.partitionBy("conv_id", "section").orderBy("turn", "role", "text")
    parts_df = normalized_df.withColumn(
        "part", floor((row_number().over(window) - 1) / section_turns)
    )
    sorted_df = parts_df.sortWithinPartitions(
        "conv_id", "section", "turn", "role", "text"
    )
    output_fields = StructType.fromDDL(
        "text string, loss_spans array<struct<start: long, end: long>>"
    )
    schema = StructType([*sorted_df.select(*SORT_KEYS).schema, *output_fields])
    return map_batches(sorted_df.drop("turn"), _format_batches, schema, template)


def _format_batches(batches: Batches, template: ChatTemplate) -> Batches:
    return (
        _format_batch(batch, template)
        for batch in align_batches_to_groups(batches, SORT_KEYS)
    )


def _format_batch(batch: pa.RecordBatch, template: ChatTemplate) -> pa.RecordBatch:
    bounds = group_bounds(batch, SORT_KEYS)
    roles = batch["role"].dictionary_encode()
    role_markers = chain.from_iterable(
        map(template.frame, roles.dictionary.to_pylist())
    )
    markers = TextBuffer.of(pa.array(["", template.begin, *role_markers]))
    contents = TextBuffer.of(template.escape(batch["text"]))

    # Each turn has four segments: an optional begin marker, header, content and footer.
    begin_ids = np.zeros(len(batch), np.int64)
    begin_ids[bounds[:-1]] = (batch["section"].to_numpy() + batch["part"].to_numpy())[
        bounds[:-1]
    ] == 0
    header_ids = 2 + 2 * roles.indices.to_numpy()
    marker_ids = np.stack([begin_ids, header_ids, header_ids + 1], axis=1)
    marker_slots = [0, 1, 3]
    lengths = np.insert(markers.lengths[marker_ids], 2, contents.lengths, axis=1)
    offsets = lengths_to_offsets(lengths.ravel())
    starts = offsets[:-1].reshape(lengths.shape)

    buffer = pa.allocate_buffer(int(offsets[-1]))
    output = np.frombuffer(buffer, np.uint8)
    is_content = np.ones(buffer.size, bool)
    marker_lengths = lengths[:, marker_slots].ravel()
    marker_positions = concat_ranges(starts[:, marker_slots].ravel(), marker_lengths)
    output[marker_positions] = markers.data[
        concat_ranges(markers.offsets[marker_ids.ravel()], marker_lengths)
    ]
    is_content[marker_positions] = False
    output[is_content] = contents.data

    is_loss_turn = np.asarray(
        pc.is_in(batch["role"], pa.array(template.loss_roles, pa.string()))
    )
    relative_starts = starts - np.repeat(
        starts[bounds[:-1], :1], np.diff(bounds), axis=0
    )
    spans = pa.StructArray.from_arrays(
        list(relative_starts[is_loss_turn, 2:].T), ["start", "end"]
    )
    return pa.record_batch(
        {
            **{name: batch[name].take(bounds[:-1]) for name in SORT_KEYS},
            "text": TextBuffer(output, offsets[4 * bounds]).arrow().cast(pa.string()),
            "loss_spans": pa.ListArray.from_arrays(
                lengths_to_offsets(is_loss_turn)[bounds], spans
            ),
        }
    )
