"""Prefix-free parsing and suffix sorting for a block of texts.

Follows Boucher et al., "Prefix-free parsing for building big BWTs" (2019). A rolling hash selects
content-defined trigger strings. A phrase runs from just after the start of one trigger to the end
of the next, so the phrase suffixes that contain a complete trigger form a prefix-free set. Two
corpus suffixes can therefore be compared by their phrase suffixes, with ties broken by the phrases
that follow.

A window is a trigger if its minimum hash is its first or last. Unlike a modulo test, this
guarantees a complete trigger in every string of `depth` bytes, so no phrase is longer than that.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

from smeltery.llm.batches import TextBuffer, lengths_to_offsets, concat_ranges

HASHED_BYTES = 8

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SCAN_BYTES = 1 << 16


@dataclass(frozen=True)
class PrefixFreeParse:
    """The ordered phrases of a block of texts. The last phrase of each text has no closing trigger.

    Phrase `i` is `data[start[i]:end[i]]` and belongs to text `owner[i]`. It owns its first
    `owned[i]` positions: those whose next trigger is the phrase's closing trigger and that have at
    least `depth` bytes remaining in their text.
    """

    data: np.ndarray
    depth: int
    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray
    owned: np.ndarray

    def trigger_names(self, phrase_indices: np.ndarray) -> np.ndarray:
        """Return a fingerprint of each given phrase's closing trigger."""
        ends = self.end[phrase_indices]
        return _fingerprints(self.data, ends - max_trigger_bytes(self.depth), ends)

    def run_names(self, phrase_indices: np.ndarray) -> np.ndarray:
        """Return a fingerprint of the span covered by each phrase's owned `depth`-byte windows."""
        starts = self.start[phrase_indices]
        return _fingerprints(
            self.data, starts, starts + self.owned[phrase_indices] + self.depth - 1
        )


def max_trigger_bytes(depth: int) -> int:
    """Return the largest trigger width that guarantees a trigger in every `depth`-byte string."""
    return (depth - HASHED_BYTES + 1) // 2 + HASHED_BYTES


def parse(texts: TextBuffer, depth: int) -> PrefixFreeParse:
    """Split texts into phrases for comparing suffixes by their first `depth` bytes."""
    width = max_trigger_bytes(depth)
    triggers = _find_triggers(texts.data, width)
    text_ends = texts.offsets[np.searchsorted(texts.offsets, triggers, "right")]
    is_phrase_start = np.zeros(len(texts.data), bool)
    is_phrase_start[triggers[triggers + width <= text_ends] + 1] = True
    phrases, text_offsets = texts.cut(is_phrase_start)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(text_offsets))
    start = phrases.offsets[:-1]
    next_start = phrases.offsets[1:]
    text_end = texts.offsets[text_indices + 1]
    owned_counts = np.maximum(np.minimum(next_start, text_end - depth + 1) - start, 0)
    end = np.minimum(next_start - 1 + width, text_end)
    return PrefixFreeParse(texts.data, depth, text_indices, start, end, owned_counts)


def suffix_order(
    parsed: PrefixFreeParse, phrase_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions owned by the given phrases, sorted by suffix.

    The second array flags suffixes whose first `depth` bytes match those of the previous suffix.
    """
    windows = sliding_window_view(np.pad(parsed.data, (0, parsed.depth)), parsed.depth)
    lengths = parsed.end - parsed.start
    phrase_ranks = _string_ranks(windows, parsed.start, lengths)
    parse_ranks = _suffix_ranks(
        phrase_ranks, np.searchsorted(parsed.owner, parsed.owner, "right")
    )

    # Deduplicate phrases so that each appears only once in the dictionary's suffix array.
    _, first_indices, dictionary_indices = np.unique(
        phrase_ranks[phrase_indices], return_index=True, return_inverse=True
    )
    dictionary = phrase_indices[first_indices]
    suffix_counts = lengths[dictionary] - max_trigger_bytes(parsed.depth) + 1
    starts = concat_ranges(parsed.start[dictionary], suffix_counts)
    ends = np.repeat(parsed.end[dictionary], suffix_counts)
    dictionary_ranks = _string_ranks(windows, starts, ends - starts)

    owned_counts = parsed.owned[phrase_indices]
    phrase_suffix_ranks = dictionary_ranks[
        concat_ranges(
            lengths_to_offsets(suffix_counts)[dictionary_indices], owned_counts
        )
    ]
    order = np.argsort(
        phrase_suffix_ranks * len(phrase_ranks)
        + np.repeat(parse_ranks[phrase_indices + 1], owned_counts)
    )
    positions = concat_ranges(parsed.start[phrase_indices], owned_counts)[order]

    candidates = np.flatnonzero(np.diff(phrase_suffix_ranks[order]) == 0) + 1
    matches_previous = np.zeros(len(positions), bool)
    matches_previous[candidates] = (
        windows[positions[candidates]] == windows[positions[candidates - 1]]
    ).all(axis=1)
    return positions, matches_previous


def _find_triggers(data: np.ndarray, width: int) -> np.ndarray:
    """Return the offsets of `width`-byte windows whose first or last rolling hash is minimal."""
    last_index = width - HASHED_BYTES
    triggers = [np.empty(0, np.int64)]
    for start in range(0, len(data) - width + 1, _SCAN_BYTES):
        chunk = data[start : start + _SCAN_BYTES + width - 1]
        # Reading eight bytes as one integer gives their base-256 polynomial hash.
        raw_hashes = np.ndarray(len(chunk) - HASHED_BYTES + 1, "<u8", chunk, strides=1)
        hashes = (raw_hashes * _HASH_MULTIPLIER >> np.uint64(32)).astype(np.uint32)
        rolling_min, span = hashes, 1
        while span <= last_index:
            step = min(span, last_index + 1 - span)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            span = span + step
        triggers.append(
            start
            + np.flatnonzero(
                (rolling_min == hashes[:-last_index])
                | (rolling_min == hashes[last_index:])
            )
        )
    return np.concatenate(triggers)


def _fingerprints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    content = data.tobytes()
    strings = (
        content[start:end] for start, end in zip(memoryview(starts), memoryview(ends))
    )
    return np.fromiter(map(xxh3_64_intdigest, strings), np.uint64, len(starts)).view(
        np.int64
    )


def _string_ranks(
    windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each byte string in lexicographic order."""
    width = windows.shape[1]
    masks = sliding_window_view(np.repeat(np.uint8([255, 0]), width), width)
    strings = windows[starts] & masks[width - lengths]
    return np.unique(strings.view(f"S{width}").ravel(), return_inverse=True)[1]


def _suffix_ranks(symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute the dense rank of each suffix `symbols[i:ends[i]]` by prefix doubling."""
    ranks, prefix_length = symbols, 1
    suffix_lengths = ends - np.arange(len(symbols))
    while len(active_indices := np.flatnonzero(suffix_lengths > prefix_length)):
        rank_pairs = ranks * (len(symbols) + 1)
        rank_pairs[active_indices] += ranks[active_indices + prefix_length] + 1
        ranks = np.unique(rank_pairs, return_inverse=True)[1]
        prefix_length = 2 * prefix_length
    return ranks
