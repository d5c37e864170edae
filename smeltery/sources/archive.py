"""Archive landing files as tables so that a delivery can be inspected or replayed later.

CSV files are archived as `file_name`, `line_no` and `line`; JSON files as `file_name` and
`content`, matching the output of `read_documents`.
"""

from __future__ import annotations

import itertools
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, count, floor, lit

from smeltery.filesystem import FileSystem
from smeltery.operators.joins import lookup
from smeltery.operators.sizes import estimate_bytes, estimate_task_count
from smeltery.scratch import materialize
from smeltery.sources.landing import (
    decode_file_name,
    list_input_files,
    read_lines,
    encode_file_name,
)

ARCHIVED_BYTES_PER_LINE = 20
MIN_LINES_PER_SPLIT = 10_000
SPLITS_PER_TASK = 4


def read_numbered_lines(
    spark: SparkSession, directory: str, pattern: str = "*"
) -> DataFrame:
    """Read the lines of matching files under `directory`, numbered from 1 within each file.

    Large files are read as parallel blocks. A line's number is its position in its block plus the
    line count of the file's preceding blocks, so no file has to be sorted or read by a single
    task. A zero-byte file yields one empty line so that it is not dropped.
    """
    text_df = read_lines(spark, [directory], pattern)
    lines_df = materialize(
        text_df.selectExpr(
            "struct(_metadata.file_path AS file, _metadata.file_block_start AS start) AS block",
            "monotonically_increasing_id() AS position",
            "value AS line",
        )
    )
    blocks_df = lines_df.groupBy("block").agg(
        F.min("position").alias("first"), count("*").alias("n")
    )
    cumulative_lines = F.sum("n").over(
        Window.partitionBy("block.file").orderBy("block.start")
    )
    offsets_df = blocks_df.select(
        "block",
        decode_file_name("block.file").alias("file_name"),
        (cumulative_lines - col("n") - col("first") + 1).alias("offset"),
    )
    numbered_df = lookup(lines_df, offsets_df, "block", "inner")
    empty_files_df = list_input_files(text_df).join(
        blocks_df.select("block.file"), "file", "left_anti"
    )
    return numbered_df.selectExpr(
        "file_name", "position + offset AS line_no", "line"
    ).union(empty_files_df.select(decode_file_name("file"), lit(1), lit("")))


def build_csv_chunks(
    archive: DataFrame, lines_per_piece: int | None = None
) -> DataFrame:
    """Convert archived CSV lines to chunks for `write_files`.

    A large file is split into several files of the same name in numbered directories, each with
    the header, so that no single task has to write all of it.
    """
    if lines_per_piece is None:
        lines_per_task = (
            estimate_bytes(archive)
            // ARCHIVED_BYTES_PER_LINE
            // estimate_task_count(archive)
        )
        lines_per_piece = max(lines_per_task // SPLITS_PER_TASK, MIN_LINES_PER_SPLIT)
    lines_df = archive.withColumn("piece", floor(col("line_no") / lines_per_piece))
    splits_df = lines_df.select("file_name", "piece").distinct()
    headers_df = splits_df.join(archive.filter("line_no = 1"), "file_name", "left")
    return (
        headers_df.fillna({"line_no": 1, "line": ""})
        .unionByName(lines_df.filter("line_no > 1"))
        .select(
            concat_ws("/", "piece", encode_file_name(col("file_name"))).alias("path"),
            col("line_no").alias("position"),
            concat("line", lit("\n")).alias("text"),
        )
    )


def build_document_chunks(archive: DataFrame) -> DataFrame:
    """Convert archived whole files to chunks for `write_files`."""
    return archive.select(
        encode_file_name(col("file_name")).alias("path"),
        lit(1).cast("bigint").alias("position"),
        col("content").alias("text"),
    )


def write_files(chunks_df: DataFrame, output_dir: str) -> None:
    """Write the `text` of each `path` in `position` order under `output_dir`, which must not exist.

    Spark's writers choose their own file names, so tasks write through Arrow's file systems.
    Each file is written to a hidden path and renamed when complete, which makes task retries safe.
    """
    output_fs = FileSystem(chunks_df.sparkSession, output_dir)
    if output_fs.exists(output_dir):
        raise FileExistsError(output_dir)
    uri = quote(re.sub(r"^s3[an]:", "s3:", output_fs.qualified(output_dir)), safe="/:@")

    def iter_buffers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.Buffer]]:
        """Yield (path, buffer) for each path in each batch. Arrow stores the text contiguously."""
        for batch in batches:
            start = 0
            for path_count in batch["path"].value_counts().to_pylist():
                text_array = pa.concat_arrays(
                    [batch["text"].slice(start, path_count["counts"])]
                )
                start += path_count["counts"]
                yield path_count["values"], text_array.buffers()[-1]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = pyarrow.fs.FileSystem.from_uri(uri)
        for path, buffers in itertools.groupby(
            iter_buffers(batches), key=lambda item: item[0]
        ):
            parent = f"{root}/{path}".rpartition("/")[0]
            temp_path = f"{parent}/.{uuid.uuid4().hex}"
            arrow_fs.create_dir(parent)
            with arrow_fs.open_output_stream(temp_path, compression=None) as stream:
                for _, buffer in buffers:
                    stream.write(buffer)
            arrow_fs.move(temp_path, f"{root}/{path}")
        return iter(())

    encoded_df = chunks_df.withColumn("text", col("text").cast("binary"))
    sorted_df = encoded_df.repartition("path").sortWithinPartitions("path", "position")
    sorted_df.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()
