"""Read CSV files whose headers differ from file to file.

Spark's CSV source matches fields by position, so a single read over such files misaligns their
columns, while one read per file makes the plan grow with the file count. Instead, all files are
scanned as text and each line is mapped to columns using its own file's header. Multiline records
are not supported.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_position,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructType

from smeltery.functions.conditions import all_of
from smeltery.functions.csv import (
    parse_field,
    has_text,
    parse_header,
    split_fields,
    strip_line_ending,
)
from smeltery.functions.parsing import parse_as
from smeltery.operators.joins import lookup
from smeltery.operators.sizes import estimate_task_count
from smeltery.sources.landing import decode_file_name, list_input_files, read_lines


@dataclass(frozen=True)
class CsvFiles:
    """A set of CSV files represented as two DataFrames with join key `file`.

    `headers` has one row per file, with `file_name` and `columns` (the header names, null where
    empty). `lines` has one row per non-blank data `line`. Files read from an archive also have a
    `data_lines` count per file and a `line_no` per line.
    """

    headers: DataFrame
    lines: DataFrame

    @classmethod
    def from_archive(cls, archive_df: DataFrame) -> CsvFiles:
        """Build from a table of `file_name`, `line_no` and `line`, where line 1 is the header."""
        archive_df = archive_df.withColumn("line", strip_line_ending("line"))
        is_data = (col("line_no") > 1) & has_text("line")
        line_counts_df = archive_df.groupBy("file_name").agg(
            count_if(is_data).alias("data_lines")
        )
        first_lines_df = archive_df.filter("line_no = 1").select("file_name", "line")
        headers_df = line_counts_df.join(first_lines_df, "file_name", "left").select(
            col("file_name").alias("file"),
            "file_name",
            parse_header(col("line")).alias("columns"),
            "data_lines",
        )
        lines_df = archive_df.filter(is_data).selectExpr(
            "file_name AS file", "line_no", "line"
        )
        return cls(headers_df, lines_df)

    def having(self, required: Sequence[str]) -> CsvFiles:
        """Filter to files whose header contains all `required` columns."""
        return replace(
            self, headers=self.headers.filter(size(missing_columns(required)) == 0)
        )

    def texts(self, column_names: Sequence[str]) -> DataFrame:
        """Return each line with `file_name`, its `field_count`, its header's `column_count`, and
        the string value of `column_names[i]` in `_<i>`. Empty and missing fields are null.
        """
        positions = transform(
            lit(list(column_names)),
            lambda name: array_position("columns", name).cast("int") - 1,
        )
        positions_df = self.headers.select(
            "file",
            "file_name",
            size("columns").alias("column_count"),
            positions.alias("positions"),
        )
        # The generator blocks predicate pushdown, so downstream filters cannot re-split the line.
        fields = explode(array(split_fields(col("line"))))
        split_df = lookup(self.lines, positions_df, "file", "inner").withColumn(
            "fields", fields
        )
        selected_fields = {
            f"_{index}": parse_field(expr(f"get(fields, positions[{index}])"))
            for index in range(len(column_names))
        }
        return split_df.withColumns({"field_count": size("fields"), **selected_fields})

    def records(
        self,
        schema: StructType,
        extra_mapping: Mapping[str, str] | None = None,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Parse each line into a typed row. Values invalid for their declared type become null.

        `extra_mapping` maps additional header names to output string columns. `keep` lists SQL
        expressions to append, evaluated over line-level columns such as `file_name`.
        """
        column_specs = [(field.name, field.name, field.dataType) for field in schema]
        column_specs += [
            (name, column, StringType())
            for name, column in (extra_mapping or {}).items()
        ]
        typed_columns = [
            parse_as(col(f"_{index}"), data_type).alias(column)
            for index, (_, column, data_type) in enumerate(column_specs)
        ]
        return self.texts([name for name, _, _ in column_specs]).select(
            *typed_columns, *map(expr, keep)
        )


class CsvScan:
    """A two-pass scan of the files under `paths`, so that a load can validate all headers first.

    Spark splits large files into blocks and provides no line numbers, so a header is
    indistinguishable from a data line that repeats it. The first pass therefore collects the few
    header candidates in each file's first block, and the second pass takes those lines from that
    result instead of from the file.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        pattern: str,
        required: Sequence[str],
    ) -> None:
        in_first_block = col("_metadata.file_block_start") == 0
        has_required_names = all_of(col("value").contains(name) for name in required)
        text_df = read_lines(spark, paths, pattern)
        self._tasks = estimate_task_count(text_df)
        self._lines = text_df.select(
            col("_metadata.file_path").alias("file"),
            strip_line_ending("value").alias("line"),
            in_first_block.alias("in_first_block"),
            (in_first_block & has_required_names).alias("looks_like_header"),
        )

    def headers(self) -> DataFrame:
        """Return one row per file, including empty files, with its `columns` and `has_data`."""
        position = when(col("in_first_block"), monotonically_increasing_id())
        header_candidate = when(col("looks_like_header"), struct("position", "line"))
        files_df = (
            self._lines.withColumn("position", position)
            .unionByName(list_input_files(self._lines), allowMissingColumns=True)
            .groupBy("file")
            .agg(
                min_by("line", "position").alias("header"),
                sort_array(collect_list(header_candidate)).alias("look_alikes"),
                (count_if(has_text("line")) > 1).alias("has_data"),
            )
        )
        return files_df.select(
            "file",
            decode_file_name("file").alias("file_name"),
            parse_header(col("header")).alias("columns"),
            "has_data",
            expr("slice(look_alikes.line, 2, size(look_alikes)) AS repeated_headers"),
        )

    def files(self, headers_df: DataFrame) -> CsvFiles:
        """Read the accepted files listed in `headers_df`, which must have all required columns.

        The scan is coalesced by input size so that many small input files do not produce many
        small output files.
        """
        lines_df = self._lines.filter(has_text("line") & ~col("looks_like_header"))
        coalesced_df = lines_df.select("file", "line").coalesce(self._tasks)
        repeated_headers_df = headers_df.select("file", explode("repeated_headers"))
        return CsvFiles(headers_df, coalesced_df.union(repeated_headers_df))


def missing_columns(required: Sequence[str]) -> Column:
    """Return the required column names missing from a `CsvFiles.headers` row, sorted."""
    return sort_array(array_except(lit(list(required)), "columns"))


def extra_columns(required: Sequence[str]) -> Column:
    """Return the distinct, non-empty extra column names in a `CsvFiles.headers` row, sorted."""
    return sort_array(array_except(array_compact("columns"), lit(list(required))))
