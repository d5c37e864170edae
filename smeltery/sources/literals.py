"""Build small typed datasets from literals. Omitted columns are null; strings need no escaping."""

from __future__ import annotations

import io
from collections.abc import Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def rows_to_dataframe(
    spark: SparkSession, schema: StructType, *rows: Mapping[str, object]
) -> DataFrame:
    """Create a DataFrame from `rows` via Arrow, so that reading it needs no Python worker."""
    return spark.createDataFrame(_rows_to_arrow(schema, *rows), schema)


def rows_to_parquet(schema: StructType, *rows: Mapping[str, object]) -> bytes:
    """Serialize `rows` to Parquet bytes."""
    buffer = io.BytesIO()
    pq.write_table(_rows_to_arrow(schema, *rows), buffer)
    return buffer.getvalue()


def _rows_to_arrow(schema: StructType, *rows: Mapping[str, object]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
