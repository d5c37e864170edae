"""Exact word, character, line and repetition counts, vectorized over a block of texts."""

from __future__ import annotations

import string

import numpy as np

from smeltery.llm.batches import (
    TextBuffer,
    key_change_mask,
    factorize,
    lengths_to_offsets,
    segment_sums,
)

# Characters counted as symbols; all other ASCII punctuation is counted separately.
SYMBOLS = "#*$%&|<>"

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_punctuation",
)

_OTHER, _SPACE, _CONTINUATION, _SYMBOL, _CAPITAL, _DIGIT, _PUNCTUATION = range(7)
_KINDS = np.full(256, _OTHER, np.uint8)
_KINDS[0x80:0xC0] = _CONTINUATION
_KINDS[list(string.whitespace.encode())] = _SPACE
_KINDS[list(string.ascii_uppercase.encode())] = _CAPITAL
_KINDS[list(string.digits.encode())] = _DIGIT
_KINDS[list(string.punctuation.encode())] = _PUNCTUATION
_KINDS[list(SYMBOLS.encode())] = _SYMBOL


def text_statistics(texts: TextBuffer) -> dict[str, np.ndarray]:
    """Compute the statistics listed in `COUNTS` for each text.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. Lines are split
    on line feeds, and blank lines are ignored. `n_dup_lines` counts lines that duplicate an earlier
    line of the same text. `n_repeat_words` counts words covered by a word trigram that occurs more
    than once in the same text.
    """
    byte_classes = np.frombuffer(
        texts.data.tobytes().translate(_KINDS.tobytes()), np.uint8
    )

    def count_bytes(byte_class: int) -> np.ndarray:
        return segment_sums(byte_classes == byte_class, texts.offsets)

    def count_per_text(text_idx: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, minlength=len(texts))

    in_word = byte_classes != _SPACE
    word_ids, word_text_idx = _factorize_segments(texts, in_word)
    line_ids, line_text_idx = _factorize_segments(
        texts, texts.data != ord("\n"), holding=in_word
    )
    return {
        "n_words": count_per_text(word_text_idx),
        "word_chars": texts.lengths - count_bytes(_SPACE) - count_bytes(_CONTINUATION),
        "n_symbols": count_bytes(_SYMBOL),
        "n_dup_lines": count_per_text(line_text_idx[~_is_first_occurrence(line_ids)]),
        "n_repeat_words": count_per_text(
            word_text_idx[_in_repeated_window(word_ids, word_text_idx)]
        ),
        "n_distinct_words": count_per_text(
            word_text_idx[_is_first_occurrence(word_ids)]
        ),
        "n_lines": count_per_text(line_text_idx),
        "n_capitals": count_bytes(_CAPITAL),
        "n_digits": count_bytes(_DIGIT),
        "n_punctuation": count_bytes(_PUNCTUATION),
    }


def _factorize_segments(
    texts: TextBuffer, in_segment: np.ndarray, holding: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return an id and a text index for each contiguous run of `in_segment` bytes.

    Equal segments within a text share an id. If the `holding` mask is given, only segments that
    contain at least one of its bytes are included.
    """
    segments, bounds = texts.cut(key_change_mask(in_segment))
    keep_mask = in_segment[segments.offsets[:-1]]
    if holding is not None:
        keep_mask &= np.logical_or.reduceat(holding, segments.offsets[:-1])
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(lengths_to_offsets(keep_mask)[bounds])
    )
    content_ids = factorize(segments.arrow().filter(keep_mask))
    return factorize(text_idx * len(text_idx) + content_ids), text_idx


def _is_first_occurrence(ids: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each id.

    Ids must be assigned in order of first appearance, so each new id raises the running maximum.
    """
    return key_change_mask(np.maximum.accumulate(ids))


def _in_repeated_window(word_ids: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    is_repeated = np.bincount(word_ids)[word_ids] > 1
    starts = np.flatnonzero(
        (text_idx[:-2] == text_idx[2:])
        & is_repeated[:-2]
        & is_repeated[1:-1]
        & is_repeated[2:]
    )
    ngram_ids = word_ids[starts]
    for offset in (1, 2):
        ngram_ids = factorize(ngram_ids * len(word_ids) + word_ids[starts + offset])
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(3)] = (
        True
    )
    return is_covered
