"""NumPy views of Arrow batches, and helpers for splitting batches into size-bounded blocks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class TextBuffer:
    """Byte strings in a contiguous buffer: string `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBuffer:
        """Create a view of a string or binary array, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def arrow(self) -> pa.Array:
        """Return a zero-copy Arrow binary array over the buffer."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def cut(self, start_mask: np.ndarray) -> tuple[TextBuffer, np.ndarray]:
        """Split before each flagged byte. Return the segments and each string's bounds in them."""
        is_boundary = np.append(start_mask, True)
        is_boundary[self.offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        return TextBuffer(self.data, segment_offsets), np.searchsorted(
            segment_offsets, self.offsets
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the integer sum of each segment of `values` between consecutive `bounds`."""
    non_empty = np.diff(bounds) > 0
    sums = np.zeros(len(non_empty), np.int64)
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=np.int64)
    return sums


def key_change_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row where any key differs from the previous row."""
    changed = np.ones(len(keys[0]), bool)
    changed[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return changed


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding the last item, is below `limit`."""
    starts = np.flatnonzero(key_change_mask(lengths_to_offsets(weights)[:-1] // limit))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )


def iter_text_blocks(
    column: pa.Array, block_bytes: int
) -> Iterator[tuple[slice, TextBuffer]]:
    """Yield (row slice, buffer) blocks of about `block_bytes`, without splitting any text."""
    for row_slice in split_by_weight(pc.binary_length(column).to_numpy(), block_bytes):
        yield row_slice, TextBuffer.of(column[row_slice])


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as zero-based codes in order of first appearance. Null gets its own code."""
    encoded = pc.dictionary_encode(values, null_encoding="encode")
    return encoded.indices.to_numpy().astype(np.int64)


def group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of rows with equal `keys`, followed by the row count."""
    is_group_start = key_change_mask(*(factorize(batch[key]) for key in keys))
    return np.append(np.flatnonzero(is_group_start), len(batch))


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `keys` so that no group spans multiple batches."""
    carryover = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*carryover, batch])
        last_group_start = group_bounds(batch, keys)[-2]
        carryover = [batch[last_group_start:]]
        if last_group_start:
            yield batch[:last_group_start]
    yield from carryover
