"""Tokenization with a pre-token cache, producing the same ids as the underlying tokenizer library.

Common BPE tokenizers never merge a visible character with a following space or line feed, or a
letter with following punctuation. Splitting a text at these boundaries gives pre-tokens, roughly
words, whose ids are independent of context. Most pre-tokens recur, so each worker caches the ids of
the most frequent ones and calls the library only on cache misses.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from tokenizers.pre_tokenizers import ByteLevel

from smeltery.llm.batches import TextBuffer, lengths_to_offsets, iter_text_blocks
from smeltery.llm.workers import release_memory

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
ID_TYPE = np.dtype("<u4")
BLOCK_BYTES = 4 << 20

_CACHE_BYTES = 40 << 20
_PROBE_TEXT = " It's  a\ttest,\r\n\n e.g. 12 345\u00a0 caf\u00e9! \u2581 <s> x\nY\n\u4e2d \u6587  "


def _build_ending_lookup(characters: Iterable[str]) -> np.ndarray:
    """Build a lookup table flagging the byte pairs that can end one of `characters` in UTF-8."""
    table = np.zeros((256, 256), bool)
    for *leading_bytes, last_byte in map(str.encode, characters):
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return table


# Whitespace in any Unicode version, plus the SentencePiece space marker.
_SPACES = [*filter(str.isspace, map(chr, range(0x3001))), "\u180e", "\u2581"]
_MAY_END_SPACE = _build_ending_lookup(_SPACES)
_MAY_START_SPACE = np.isin(np.arange(256), [space.encode()[0] for space in _SPACES])
_LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x250)]))
)
_ENDS_LATIN_LETTER = _build_ending_lookup(_LATIN_LETTERS)
_WORD = re.compile(f" ?[{_LATIN_LETTERS}]+")
_IS_DELIMITER = np.isin(np.arange(256), list(b" \n,.!?;:"))

# Byte-level models map visible bytes to themselves and the rest to code points starting at 256.
_VISIBLE = set(ByteLevel.alphabet())
_STAND_INS = map(chr, count(256))
_BYTE_LEVEL_ALPHABET = "".join(
    c if c in _VISIBLE else next(_STAND_INS) for c in map(chr, range(256))
)


class Vocabulary(NamedTuple):
    """An in-memory copy of a tokenizer file, so executors do not need access to its path."""

    suffix: str
    content: bytes

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Vocabulary:
        """Load a Hugging Face tokenizers `.json` file or a SentencePiece `.model` file.

        `folder` defaults to the TOKENIZER_DIR environment variable. Raises ValueError if a probe
        text shows that the tokenizer merges across word boundaries.
        """
        path = Path(folder or os.environ[TOKENIZER_FOLDER_VARIABLE], name)
        vocabulary = cls(path.suffix, path.read_bytes())
        if not CachedEncoder(vocabulary).agrees_with_library(_PROBE_TEXT):
            raise ValueError(
                f"the tokens of {name} change when a text is cut into words"
            )
        return vocabulary


class _TokenizersBackend:
    """Backend for Hugging Face tokenizers.

    A byte-level tokenizer passes words to its model unsplit, so words can skip preprocessing.
    """

    prefix = b""

    def __init__(self, content: bytes) -> None:
        self._tokenizer = tokenizer = tokenizers.Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._words_stay_whole = (
            tokenizer.normalizer is None
            and isinstance(tokenizer.pre_tokenizer, ByteLevel)
            and not any(
                token == " " or _WORD.fullmatch(token) for token in added_tokens
            )
        )

    def whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def each(self, pretokens: list[str]) -> Iterator[list[int]]:
        tokenize = self._tokenizer.model.tokenize
        for pretoken in pretokens:
            if self._words_stay_whole and _WORD.fullmatch(pretoken):
                byte_level_text, _ = codecs.charmap_decode(
                    pretoken.encode(), "strict", _BYTE_LEVEL_ALPHABET
                )
                yield [token.id for token in tokenize(byte_level_text)]
            else:
                yield self.whole(pretoken)


class _SentencePieceBackend:
    """Backend for SentencePiece.

    The library prepends a space to every input. To keep that space out of a pre-token, each one is
    encoded after a line feed and the leading ids are then dropped.
    """

    prefix = b" "

    def __init__(self, content: bytes) -> None:
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        self._lead = len(self.whole("\n"))

    def whole(self, text: str) -> list[int]:
        return self._processor.encode(text)

    def each(self, pretokens: list[str]) -> Iterator[list[int]]:
        encoded = self._processor.encode(
            [f"\n{pretoken}" for pretoken in pretokens], num_threads=1
        )
        return (ids[self._lead :] for ids in encoded)


class CachedEncoder:
    """A tokenizer with a size-bounded cache that evicts the least frequently used pre-tokens."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        backends = {".json": _TokenizersBackend, ".model": _SentencePieceBackend}
        if vocabulary.suffix not in backends:
            raise ValueError(f"a tokenizer file must end in {' or '.join(backends)}")
        self._library = backends[vocabulary.suffix](vocabulary.content)
        self._known = self._known_ids = pa.array([], pa.large_binary())
        self._uses = np.zeros(0)

    def pretokens(self, texts: TextBuffer) -> tuple[TextBuffer, np.ndarray]:
        """Return the pre-tokens of all texts and the offsets that delimit each text among them."""
        if prefix := self._library.prefix:
            non_empty = texts.lengths > 0
            data = np.insert(texts.data, texts.offsets[:-1][non_empty], ord(prefix))
            texts = TextBuffer(data, lengths_to_offsets(texts.lengths + non_empty))
        return texts.cut(_pretoken_starts(texts.data))

    def pretoken_ids(self, pretokens: pa.Array) -> TextBuffer:
        """Return the token ids of each pre-token as raw `ID_TYPE` bytes."""
        dict_encoded = pretokens.cast(pa.large_binary()).dictionary_encode()
        distinct = dict_encoded.dictionary
        dict_indices = dict_encoded.indices
        # Probe the block with the cache keys, as its smaller hash table is much faster to build.
        block_indices = pc.index_in(self._known, distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct), -1)
        cache_indices[block_indices[block_indices >= 0]] = np.flatnonzero(
            block_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        release_memory()
        self._learn(distinct.take(cache_misses))
        self._uses[cache_indices] += np.bincount(dict_indices)
        ids = self._known_ids.take(cache_indices).take(dict_indices)
        self._forget_least_used()
        release_memory()
        return TextBuffer.of(ids)

    def text_ids(self, texts: TextBuffer) -> TextBuffer:
        """Return each text's token ids as raw `ID_TYPE` bytes, without adding special tokens."""
        pretokens, text_offsets = self.pretokens(texts)
        ids = self.pretoken_ids(pretokens.arrow())
        return TextBuffer(ids.data, ids.offsets[text_offsets])

    def agrees_with_library(self, text: str) -> bool:
        """Return whether encoding by pre-token gives the same ids as encoding the whole text."""
        ids = self.text_ids(TextBuffer.of(pa.array([text]))).data.view(ID_TYPE)
        return ids.tolist() == self._library.whole(text)

    def _learn(self, pretokens: pa.Array) -> None:
        id_arrays = [self._known_ids]
        for _, block in iter_text_blocks(pretokens, 1 << 16):
            raw_pretokens = block.arrow().to_numpy(zero_copy_only=False)
            encoded = list(
                self._library.each(
                    [raw.decode(errors="replace") for raw in raw_pretokens]
                )
            )
            ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
            offsets = (
                lengths_to_offsets(np.fromiter(map(len, encoded), np.int64))
                * ID_TYPE.itemsize
            )
            id_arrays.append(TextBuffer(ids.view(np.uint8), offsets).arrow())
        self._known_ids = pa.concat_arrays(id_arrays)
        self._known = pa.concat_arrays([self._known, pretokens])
        self._uses = np.pad(self._uses, (0, len(pretokens)))

    def _forget_least_used(self) -> None:
        while self._known.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            num_evicted = len(self._uses) // 4 + 1
            retained = np.sort(
                np.argpartition(self._uses, num_evicted - 1)[num_evicted:]
            )
            self._known, self._known_ids = self._known.take(
                retained
            ), self._known_ids.take(retained)
            self._uses = self._uses[retained] * 0.9


def _pretoken_starts(data: np.ndarray) -> np.ndarray:
    """Flag bytes that start a pre-token. Uncertain boundaries are skipped, which is always safe."""
    positions = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(_IS_DELIMITER.tobytes()), bool)
    )
    delimiters = data[positions]
    prev_bytes = tuple(data.take(positions - lag, mode="clip") for lag in (2, 1))
    is_boundary = np.where(
        delimiters <= ord(" "),
        ~_MAY_END_SPACE[prev_bytes],
        _ENDS_LATIN_LETTER[prev_bytes],
    )
    line_starts = (
        positions[is_boundary & (delimiters == ord("\n")) & (positions + 1 < len(data))]
        + 1
    )
    is_start = np.zeros(len(data), bool)
    is_start[positions[is_boundary]] = True
    is_start[line_starts[~_MAY_START_SPACE[data[line_starts]]]] = True
    return is_start


@lru_cache(maxsize=1)
def get_worker_encoder(vocabulary: Vocabulary) -> CachedEncoder:
    """Return this Python worker's encoder, whose cache persists across tasks."""
    return CachedEncoder(vocabulary)
