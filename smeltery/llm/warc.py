"""Read and write folders of Zstandard-compressed WARC archives.

Tasks stream the files through Arrow's file systems (local, HDFS, S3, GCS or Azure), so memory
usage scales with the largest record rather than the archive size.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, make_valid_utf8, sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from smeltery.filesystem import FileSystem
from smeltery.llm.rows import quoted_col, utf8_bytes
from smeltery.llm.warc_format import (
    Entry,
    WarcError,
    read_archive,
    serialize_record,
    write_archive,
)
from smeltery.llm.workers import Batches, map_batches
from smeltery.operators.joins import lookup
from smeltery.scratch import materialize, scratch_scope

SUFFIX = ".warc.zst"
# Extension fields that link records to their source rows.
PAGE_ID_FIELD = "WARC-Page-ID"
ORIGINAL_PAGE_ID_FIELD = "WARC-Refers-To-Page-ID"
UNKNOWN_URL = "about:blank"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 2_000
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


def read_warc(
    spark: SparkSession, path: str, strict: bool = True, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Read `.warc.zst` archives from a folder, file or glob, returning one row per record.

    Each row holds the record's location (`archive`, `offset`, `length`), `record_type`, `url`,
    header `fields` keyed by lowercase name, and `payload` without HTTP headers. `payload_bytes` and
    `payload_digest` (hex SHA-256) are computed from the payload. Revisit records have no payload
    and report the values declared for the original instead.

    If `strict`, a corrupt frame, missing field, or length or digest mismatch fails the job.
    Otherwise it produces a row with only the location and `error`. Empty files produce no rows.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(path)
    )
    schema = from_arrow_schema(_RECORD_SCHEMA)
    return map_batches(
        files.select("path"), _read_files, schema, strict, max_record_bytes
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    id_col: str = "page_id",
    url: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 100,
) -> int:
    """Write one WARC record per row to an empty folder and return the number of files written.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest
    id becomes a response record and the rest become revisit records. Rows tied for that id are all
    responses, and null ids sort last. Null HTML becomes an empty payload, a null URL becomes
    `about:blank`, and spaces and control characters in URLs are percent-encoded. `captured_at` is
    in UTC. Pages are never truncated, other columns are ignored regardless of name, and empty
    input produces no files.

    Each task writes a hidden temporary file and renames it on completion, so a retried task
    overwrites its own output. Pages are shuffled only if there are too many duplicate digests to
    broadcast, in which case hot keys are salted.
    """
    filesystem = FileSystem(pages.sparkSession, folder)
    if filesystem.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    filesystem.make_folder(folder)
    df = pages.select(
        quoted_col(id_col).cast("long").alias("page_id"),
        make_valid_utf8(quoted_col(url).cast("string")).alias("url"),
        utf8_bytes(html_col).alias("payload"),
    ).withColumn("digest", unhex(sha2("payload", 256)))
    originals = (
        df.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    with scratch_scope():
        joined = lookup(df, materialize(originals), "digest")
        date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")
        files = map_batches(
            joined, _write_file, "file string", filesystem.qualified(folder), date
        )
        return files.count()


def _resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    scheme, authority, rest = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups()
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    return fs.FileSystem.from_uri(f"{scheme}://{authority or ''}{quote(rest)}")


def _write_file(batches: Batches, folder: str, date: str) -> Batches:
    records = (_build_page_record(date, **page) for page in _iter_rows(batches))
    first_record = next(records, None)
    if first_record is None:
        return
    filesystem, folder = _resolve_file_system(folder)
    filename = f"part-{TaskContext.get().partitionId():06d}{SUFFIX}"
    tmp_path = f"{folder}/.{filename}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        tmp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        write_archive(file, chain([first_record], records))
    filesystem.move(tmp_path, f"{folder}/{filename}")
    yield pa.record_batch({"file": [filename]})


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from batch[start : start + _BATCH_ROWS].to_pylist()


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: bytes,
    original: int | None,
) -> bytes:
    def make_record_id(page: int | None) -> str:
        return (
            f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page}/{digest.hex()}').urn}>"
        )

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url or UNKNOWN_URL
        ),
        "WARC-Payload-Digest": f"sha256:{digest.hex()}",
        PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    ) % len(payload)
    if original in (None, page_id):
        return serialize_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original),
        ORIGINAL_PAGE_ID_FIELD: original,
    }
    return serialize_record(fields | revisit_fields, http_header)


def _read_files(batches: Batches, strict: bool, max_record_bytes: int) -> Batches:
    rows, buffered_bytes = [], 0
    for archive in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        filesystem, path = _resolve_file_system(archive)
        with filesystem.open_input_stream(
            path, compression=None, buffer_size=_BUFFER_BYTES
        ) as file:
            for entry in read_archive(file, max_record_bytes):
                if entry.error and strict:
                    raise WarcError(f"{archive} at byte {entry.offset}: {entry.error}")
                rows.append(_entry_to_row(archive, entry))
                buffered_bytes += len(rows[-1].get("payload") or b"")
                if buffered_bytes >= _BATCH_BYTES or len(rows) == _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _entry_to_row(archive: str, entry: Entry) -> dict[str, object]:
    location = {"archive": archive, "offset": entry.offset, "length": entry.length}
    if entry.record is None:
        return location | {"error": entry.error}
    return location | {
        "record_type": entry.record.fields["warc-type"],
        "url": entry.record.fields.get("warc-target-uri"),
        "fields": entry.record.fields,
        "payload": entry.record.payload,
        "payload_bytes": entry.record.payload_bytes,
        "payload_digest": entry.record.payload_sha256,
    }
