"""Helpers for comparing query results regardless of row order."""

from __future__ import annotations

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def _nulls_first_key(value: object) -> tuple:
    if isinstance(value, float):
        return (1, math.isnan(value), 0 if math.isnan(value) else value)
    return (0,) if value is None else (1, value)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows, comparing float columns last so rounding errors do not affect the order."""
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.field(index).type),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [_nulls_first_key(row[index]) for index in sort_indices]
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)


def collect_sorted_rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame, or the given columns, as sorted tuples with nulls first."""
    rows = (frame.select(*columns) if columns else frame).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [_nulls_first_key(value) for value in row]
    )


def list_data_files(frame: DataFrame) -> list[str]:
    """List the Parquet data files that a DataFrame reads."""
    return [file for file in frame.inputFiles() if file.endswith(".parquet")]


def get_physical_plan(frame: DataFrame) -> str:
    """Return the formatted physical plan printed by `explain`."""
    with redirect_stdout(io.StringIO()) as output:
        frame.explain("formatted")
    return output.getvalue()
