"""Read the landing directory, which has one subdirectory per source with files at any depth.

<landing>/customers/*            one JSON array per file, or JSON Lines if named *.jsonl
<landing>/orders/orders_*.csv    files with other names are ignored
<landing>/products/*             CSV, regardless of file name
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
)

from smeltery.sources.literals import rows_to_dataframe
from smeltery.tables import TEXT, build_schema

CSV_SUFFIX = ".csv"
JSON_LINES_SUFFIX = ".jsonl"
ORDER_FILE_PREFIX = "orders_"
ORDER_FILES_GLOB = f"{ORDER_FILE_PREFIX}*{CSV_SUFFIX}"
ALL_FILES_GLOB = "*"

# Characters that are invalid in Hadoop file names or, as a prefix, hide the file from Spark.
_NAME_ESCAPES = (
    ("", "/", "%2F"),
    ("", ":", "%3A"),
    ("^", ".", "%2E"),
    ("^", "_", "%5F"),
)


def is_order_file(file_name: Column) -> Column:
    """Return whether the name matches the order file pattern (case-sensitive)."""
    return file_name.startswith(ORDER_FILE_PREFIX) & file_name.endswith(CSV_SUFFIX)


def create_file_reader(spark: SparkSession, pattern: str) -> DataFrameReader:
    """Create a reader that lists files recursively and opens only those matching `pattern`."""
    return spark.read.options(recursiveFileLookup=True, pathGlobFilter=pattern)


def read_lines(spark: SparkSession, paths: Sequence[str], pattern: str) -> DataFrame:
    """Read the lines of matching files into `value`, with LF as the only line separator."""
    return create_file_reader(spark, pattern).text(list(paths), lineSep="\n")


def list_input_files(scan_df: DataFrame) -> DataFrame:
    """Return one row per input `file` of a scan, in the same format as `_metadata.file_path`.

    This includes zero-byte files, for which the scan itself produces no rows.
    """
    file_rows = (
        {"file": re.sub(r"^(\w+):///", r"\1:/", uri)} for uri in scan_df.inputFiles()
    )
    return rows_to_dataframe(
        scan_df.sparkSession, build_schema(file=TEXT), *file_rows
    ).coalesce(1)


def list_file_metadata(spark: SparkSession, directory: str, pattern: str) -> DataFrame:
    """Return each matching file's `path`, plus its `size` and `modified` (null for empty files)."""
    scan_df = create_file_reader(spark, pattern).format("binaryFile").load(directory)
    non_empty_df = scan_df.selectExpr(
        "_metadata.file_path AS file",
        "length AS size",
        "unix_millis(modificationTime) AS modified",
    )
    files_df = list_input_files(scan_df).join(non_empty_df, "file", "left")
    return files_df.select(_decode_uri(col("file")).alias("path"), "size", "modified")


def escape_glob_paths(paths: Sequence[str]) -> list[str]:
    """Escape glob metacharacters so that Spark treats the file paths literally."""
    return [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths]


def encode_file_name(file_name: Column) -> Column:
    """Escape a file name to keep it visible to Spark and prevent path traversal."""
    for anchor, character, escape in _NAME_ESCAPES:
        file_name = regexp_replace(file_name, anchor + re.escape(character), escape)
    return file_name


def decode_file_name(file_uri: Column | str) -> Column:
    """Extract the original file name from a URI, reversing `encode_file_name`."""
    file_name = _decode_uri(substring_index(file_uri, "/", -1))
    for anchor, character, escape in _NAME_ESCAPES:
        file_name = regexp_replace(file_name, anchor + escape, character)
    return file_name


def _decode_uri(uri: Column) -> Column:
    return url_decode(replace(uri, lit("+"), lit("%2B")))
