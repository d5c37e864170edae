"""Read JSON files that contain either one array of objects or one object per line.

An array is accepted only if all of it is valid, so it is parsed by a single task. Large exports
should therefore be split into many files or use JSON Lines. Spark's JSON source is not used because
it accepts a top-level object and trailing text, and cannot distinguish a missing key from a null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    expr,
    flatten,
    from_json,
    isnotnull,
    json_object_keys,
    lit,
    map_keys,
    regexp_replace,
    replace,
    struct,
    transform,
    try_element_at,
    when,
)

from smeltery.operators.merge import union_all
from smeltery.operators.sizes import estimate_task_count
from smeltery.sources.landing import (
    ALL_FILES_GLOB,
    JSON_LINES_SUFFIX,
    decode_file_name,
    create_file_reader,
    list_input_files,
    read_lines,
)

# Values are read as strings: booleans become their literal text and nested values their JSON.
_JSON_OBJECT_TYPE = "map<string, string>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_EOF_SENTINEL_KEY = "smeltery:end-of-file"

# The parser would reformat numbers and make an object indistinguishable from a string holding one.
# So numbers, and strings that might hold an object, are first rewritten as strings with this prefix.
_RAW_VALUE_MARKER = "smeltery:as-written:"
_STRING_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_SKIP_PATTERN = (
    rf'(?:[^"\d-]++|"(?![{{\s\\]){_STRING_PATTERN}"|"{_STRING_PATTERN}"(?=\s*+:))*+'
)
_NEXT_VALUE_PATTERN = (
    rf'\G({_SKIP_PATTERN})(?:({_NUMBER_PATTERN})(?=\s*+[,}}\]])|"({_STRING_PATTERN})")'
)


def read_documents(spark: SparkSession, directory: str) -> DataFrame:
    """Read `file_name` and `content` for each file under `directory`, or each line for JSON Lines.

    Each line is wrapped in its own array, and large JSON Lines files are split across tasks. Spark
    assigns only a few dozen files to a task, however small they are, so the scan is coalesced by
    input size to avoid writing many small files to the warehouse.
    """
    file_col = col("_metadata.file_path").alias("file")
    files_df = (
        create_file_reader(spark, ALL_FILES_GLOB).format("binaryFile").load(directory)
    )
    array_files_df = files_df.filter(
        ~col("_metadata.file_name").endswith(JSON_LINES_SUFFIX)
    )
    lines_df = read_lines(spark, [directory], f"*{JSON_LINES_SUFFIX}")
    document_dfs = [
        array_files_df.select(file_col, col("content").cast("string")).coalesce(
            estimate_task_count(files_df)
        ),
        lines_df.select(file_col, expr("concat('[', value, ']') AS content")),
        list_input_files(files_df).join(files_df.select(file_col), "file", "left_anti"),
    ]
    content_col = coalesce("content", lit("")).alias("content")
    return union_all(document_dfs).select(
        decode_file_name("file").alias("file_name"), content_col
    )


def parse_documents(documents_df: DataFrame) -> DataFrame:
    """Return `file_name` and `records`, which is null unless the whole file is an array of objects.

    The parser silently stops after the first complete value. The content is therefore wrapped in
    an outer array with an EOF sentinel, which the parser reaches only if there is no trailing text.
    """
    marked = regexp_replace(
        "content", _NEXT_VALUE_PATTERN, f'$1"{_RAW_VALUE_MARKER}$2$3"'
    )
    wrapped = concat(lit("["), marked, lit(f', [{{"{_EOF_SENTINEL_KEY}": ""}}]]'))
    # The generator blocks predicate pushdown, so downstream filters cannot re-parse the file.
    parsed = explode(
        array(
            from_json(
                wrapped, f"array<array<{_JSON_OBJECT_TYPE}>>", _STRICT_JSON_OPTIONS
            )
        )
    )
    return documents_df.select("file_name", parsed.alias("parsed")).selectExpr(
        "file_name",
        f"""IF(size(parsed) = 2
               AND map_contains_key(get(get(parsed, 1), 0), '{_EOF_SENTINEL_KEY}')
               AND forall(get(parsed, 0), record -> record IS NOT NULL),
               get(parsed, 0), NULL) AS records""",
    )


def describe_documents(documents_df: DataFrame, nested_key: str) -> DataFrame:
    """Return each file's `record_count`, its record keys as `fields`, and the keys of the objects
    under `nested_key` as `nested_fields`. All three are null for a malformed file.
    """

    def collect_distinct_keys(get_keys: Callable[[Column], Column]) -> Column:
        return array_distinct(flatten(array_compact(transform("records", get_keys))))

    return parse_documents(documents_df).select(
        "file_name",
        array_size("records").cast("bigint").alias("record_count"),
        collect_distinct_keys(lambda record: map_keys(record)).alias("fields"),
        collect_distinct_keys(
            lambda record: json_object_keys(record[nested_key])
        ).alias("nested_fields"),
    )


def records(
    documents_df: DataFrame,
    fields: Mapping[str, str],
    nested_key: str,
    nested_fields: Mapping[str, str],
) -> DataFrame:
    """Return one row per record in the well-formed files, mapping keys to columns via `fields`.

    Key matching is exact and case-sensitive. All values are strings, and numbers keep their source
    formatting. The exception is the `nested_key` column, a struct of `nested_fields` that is null
    unless the record has an object under that key.
    """

    def extract_fields(
        map_column: str, field_mapping: Mapping[str, str]
    ) -> dict[str, Column]:
        values = {
            name: try_element_at(map_column, lit(key))
            for key, name in field_mapping.items()
        }
        return {
            name: _strip_markers(value).alias(name) for name, value in values.items()
        }

    nested_map = from_json(
        try_element_at("record", lit(nested_key)),
        _JSON_OBJECT_TYPE,
        _STRICT_JSON_OPTIONS,
    )
    nested_struct = when(
        isnotnull("inner"), struct(*extract_fields("inner", nested_fields).values())
    )
    columns = extract_fields("record", fields) | {
        nested_key: nested_struct.alias(nested_key)
    }
    # This filter lets the optimizer prune the branch that finds empty files.
    parsed_df = parse_documents(documents_df.filter("content != ''"))
    exploded_df = parsed_df.select(explode("records").alias("record"))
    return exploded_df.withColumn("inner", nested_map).select(*columns.values())


def _strip_markers(value: Column) -> Column:
    """Restore a value's source text by removing raw-value markers, including in nested JSON."""
    restored = replace(
        regexp_replace(value, f'"{_RAW_VALUE_MARKER}({_NUMBER_PATTERN})"', "$1"),
        lit(_RAW_VALUE_MARKER),
    )
    return when(value.contains(_RAW_VALUE_MARKER), restored).otherwise(value)
