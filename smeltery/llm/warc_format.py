"""Serialize and parse WARC records (ISO 28500) and Zstandard-compressed WARC files.

A file may start with a skippable frame containing an optionally compressed dictionary.
Each record is stored in its own frame, which allows random access by offset.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain
from typing import BinaryIO

import zstandard

# Magic numbers for data, skippable and dictionary frames.
DATA_FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_FRAME_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_FRAME_MAGIC = 0x184D2A5D

# Supported WARC versions and the header fields required in every record.
SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_FIELDS = ("warc-record-id", "warc-type", "warc-date", "content-length")

_BLANK_LINE = b"\r\n\r\n"
_DATE_PATTERN = re.compile(
    r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII
)
_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")
_RUN_LENGTH_BLOCK = 1
_DICTIONARY_BYTES = 32 << 10
_MAX_DICTIONARY_BYTES = 16 << 20
_TRAINING_BYTES = 1 << 20


class WarcError(ValueError):
    """Raised when an archive or record is malformed."""


@dataclass(frozen=True)
class Record:
    """A validated record. Field names are lowercase; a revisit has a length but no payload."""

    fields: dict[str, str]
    payload: bytes | None
    payload_bytes: int | None
    payload_sha256: str | None


@dataclass(frozen=True)
class Entry:
    """The result of reading one frame: either a parsed record or an error message."""

    offset: int
    length: int
    record: Record | None = None
    error: str | None = None


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting `fields` set to None and adding the block's Content-Length."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(
        [SUPPORTED_VERSIONS[-1], *lines, f"Content-Length: {len(block)}"]
    )
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def write_archive(file: BinaryIO, records: Iterable[bytes]) -> None:
    """Write all records, preceded by a dictionary if the first ones suffice to train it."""
    records = iter(records)
    buffered = []
    buffered_bytes = 0
    while buffered_bytes < _TRAINING_BYTES and (record := next(records, None)):
        buffered.append(record)
        buffered_bytes += len(record)
    try:
        samples = [record[:_TRAINING_BYTES] for record in buffered]
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=512, d=8)
    except zstandard.ZstdError:
        dictionary = None
    else:
        compressed = zstandard.compress(dictionary.as_bytes())
        file.write(
            struct.pack("<II", DICTIONARY_FRAME_MAGIC, len(compressed)) + compressed
        )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    for record in chain(buffered, records):
        file.write(compressor.compress(record))


def read_archive(file: BinaryIO, max_record_bytes: int) -> Iterator[Entry]:
    """Yield the entries of an archive, holding one record in memory at a time.

    Reading continues after an invalid record. If frame boundaries can no longer be determined,
    it stops after yielding a final entry with the error.
    """
    reader = _ByteReader(file)
    decompressor = zstandard.ZstdDecompressor()
    while True:
        offset = reader.position
        try:
            magic = reader.magic()
            if magic is None:
                return
            if magic == DICTIONARY_FRAME_MAGIC and offset == 0:
                decompressor = zstandard.ZstdDecompressor(
                    dict_data=_read_dictionary(reader)
                )
            elif magic in SKIPPABLE_FRAME_MAGICS:
                reader.skip(reader.number(4))
            elif magic == DATA_FRAME_MAGIC:
                yield _read_entry(reader, offset, decompressor, max_record_bytes)
            else:
                raise WarcError("no Zstandard frame starts here")
        except (WarcError, zstandard.ZstdError) as error:
            yield Entry(offset, reader.position - offset, error=str(error))
            return


def parse_record(raw: bytes) -> Record:
    """Parse a record and validate its version, fields, length and digests."""
    header, blank_line, rest = raw.partition(_BLANK_LINE)
    version, *lines = _unfold_header_lines(header)
    if version not in SUPPORTED_VERSIONS or not blank_line:
        raise WarcError("the frame does not open with a WARC header")
    if not all(":" in line for line in lines):
        raise WarcError("a header line has no field name")
    fields = _parse_fields(lines)
    if missing := [name for name in MANDATORY_FIELDS if not fields.get(name)]:
        raise WarcError(f"the header lacks {', '.join(missing)}")
    if not _DATE_PATTERN.fullmatch(fields["warc-date"]):
        raise WarcError("WARC-Date is not a UTC date")
    block = rest.removesuffix(_BLANK_LINE)
    if len(block) == len(rest) or _parse_content_length(fields) != len(block):
        raise WarcError("the record does not end where its Content-Length says")
    _check_digest(fields, "warc-block-digest", block)

    payload, http_fields = block, {}
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
        http_fields = _parse_fields(_unfold_header_lines(http_header)[1:])
    if fields["warc-type"] == "revisit":
        algorithm, digest = _parse_digest(fields, "warc-payload-digest")
        sha256 = digest.hex() if algorithm == "sha256" else None
        return Record(fields, None, _parse_content_length(http_fields), sha256)
    if "warc-truncated" not in fields:
        _check_digest(fields, "warc-payload-digest", payload)
    return Record(fields, payload, len(payload), hashlib.sha256(payload).hexdigest())


class _TruncatedFrameError(WarcError):
    """The file ends inside a frame."""


class _ByteReader:
    """A stream reader that tracks its position and raises on short reads."""

    def __init__(self, file: BinaryIO) -> None:
        self._file, self.position = file, 0

    def take(self, size: int) -> bytes:
        content = self._file.read(size)
        self.position += len(content)
        if len(content) < size:
            raise _TruncatedFrameError("the file ends inside a frame")
        return content

    def number(self, size: int) -> int:
        return int.from_bytes(self.take(size), "little")

    def skip(self, size: int) -> None:
        while size:
            size -= len(self.take(min(size, zstandard.BLOCKSIZE_MAX)))

    def magic(self) -> int | None:
        """Read the next frame's magic number, or return None at EOF."""
        first_byte = self._file.read(1)
        self.position += len(first_byte)
        return (
            int.from_bytes(first_byte + self.take(3), "little") if first_byte else None
        )


def _read_dictionary(reader: _ByteReader) -> zstandard.ZstdCompressionDict:
    content = reader.take(min(reader.number(4), _MAX_DICTIONARY_BYTES + 1))
    if len(content) <= _MAX_DICTIONARY_BYTES and content.startswith(
        zstandard.FRAME_HEADER
    ):
        content = (
            zstandard.ZstdDecompressor()
            .stream_reader(content)
            .read(_MAX_DICTIONARY_BYTES + 1)
        )
    if len(content) > _MAX_DICTIONARY_BYTES:
        raise WarcError("the dictionary is too large")
    return zstandard.ZstdCompressionDict(content)


def _iter_frame_parts(reader: _ByteReader) -> Iterator[bytes]:
    """Yield the header, blocks and checksum of the frame whose magic number was just read."""
    header = zstandard.FRAME_HEADER + reader.take(1)
    header += reader.take(zstandard.frame_header_size(header) - len(header))
    yield header
    is_last = False
    while not is_last:
        block_header = reader.take(3)
        bits = int.from_bytes(block_header, "little")
        is_last = bits & 1
        block_type = bits >> 1 & 3
        size = bits >> 3
        yield block_header + reader.take(1 if block_type == _RUN_LENGTH_BLOCK else size)
    if zstandard.get_frame_parameters(header).has_checksum:
        yield reader.take(4)


def _read_entry(
    reader: _ByteReader,
    offset: int,
    decompressor: zstandard.ZstdDecompressor,
    max_record_bytes: int,
) -> Entry:
    parts = _iter_frame_parts(reader)
    decoder = decompressor.decompressobj()
    raw = bytearray()
    try:
        for part in parts:
            raw += decoder.decompress(part)
            if len(raw) > max_record_bytes:
                raise WarcError(f"the record is longer than {max_record_bytes} bytes")
        return Entry(offset, reader.position - offset, parse_record(bytes(raw)))
    except _TruncatedFrameError:
        raise
    except (WarcError, zstandard.ZstdError) as error:
        length = reader.position - offset + sum(map(len, parts))
        return Entry(offset, length, error=str(error))


def _unfold_header_lines(header: bytes) -> list[str]:
    return re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")


def _parse_fields(lines: Iterable[str]) -> dict[str, str]:
    parts = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in parts}


def _parse_content_length(fields: Mapping[str, str]) -> int | None:
    length = fields.get("content-length", "")
    return int(length) if _LENGTH_PATTERN.fullmatch(length) else None


def _parse_digest(fields: Mapping[str, str], name: str) -> tuple[str | None, bytes]:
    """Parse a hex or Base32 digest field if it is present and its algorithm is supported."""
    algorithm, _, value = fields.get(name, "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None, b""
    value = value.rstrip("=")
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError as error:
        raise WarcError(f"{name} is unreadable") from error


def _check_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    algorithm, digest = _parse_digest(fields, name)
    if algorithm and hashlib.new(algorithm, content).digest() != digest:
        raise WarcError(f"{name} does not match the content")
