"""Stage rows alongside the tables so that they can be counted and validated before commit."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array_position, expr, lit
from pyspark.sql.types import StructType

from smeltery.functions.names import quote_identifier
from smeltery.operators.schemas import merge_schemas
from smeltery.operators.sizes import scale_shuffle_partitions, create_partitioned_writer
from smeltery.sources.layouts import PartitionSpec
from smeltery.sources.literals import rows_to_dataframe

# Internal columns that name the staging directories. They are not part of any table schema.
_ROUTE_COLUMN = "smeltery_route"
_PARTITION_COLUMN = "smeltery_partition"
# Staged rows take effect only when committed to a table, so nothing checks for a _SUCCESS file.
_NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


@dataclass(frozen=True)
class StagedData:
    """Staged rows, with one subdirectory per partition. Readable until committed to a table."""

    spark: SparkSession
    schema: StructType
    folders: tuple[str, ...] = ()
    count: int = 0

    def read(self) -> DataFrame:
        """Read the staged rows."""
        return read_folders(self.spark, self.schema, self.folders)

    def __add__(self, other: StagedData) -> StagedData:
        schema = merge_schemas(self.schema, other.schema)
        return StagedData(
            self.spark, schema, self.folders + other.folders, self.count + other.count
        )


class Route(NamedTuple):
    """The output columns and partition spec of a destination."""

    columns: Sequence[str]
    layout: PartitionSpec | None


def read_folders(
    spark: SparkSession, schema: StructType, directories: Sequence[str]
) -> DataFrame:
    """Recursively read the Parquet files under `directories`. Missing columns are read as null."""
    if not directories:
        return rows_to_dataframe(spark, schema)
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    return scale_shuffle_partitions(reader.parquet(*directories))


def write_routed(
    df: DataFrame,
    path: str,
    route_col: Column,
    routes: Mapping[str, Route],
    rebalance: bool,
) -> dict[str, StagedData]:
    """Write rows to the destination named by `route_col` and count them, in a single pass.

    Columns that a destination does not use are set to null there and take no space. With
    `rebalance`, rows are rebalanced first so that each partition gets a few well-sized files.
    """
    # The writer sorts by destination, and integers sort much faster than strings.
    route_ids = {dest: route_id for route_id, dest in enumerate(routes, start=1)}
    partition_exprs = {
        dest: spec.sql if spec else 0 for dest, (_, spec) in routes.items()
    }
    when_clauses = (
        f"WHEN {route_ids[dest]} THEN {partition_exprs[dest]}" for dest in routes
    )
    masked_columns = {}
    for name in df.columns:
        matching_route_ids = [
            str(route_ids[dest]) for dest in routes if name in routes[dest].columns
        ]
        if 0 < len(matching_route_ids) < len(routes):
            masked_columns[name] = expr(
                f"IF({_ROUTE_COLUMN} IN ({', '.join(matching_route_ids)}), {quote_identifier(name)}, NULL)"
            )
    routed_df = (
        df.withColumn(_ROUTE_COLUMN, array_position(lit(list(routes)), route_col))
        .withColumns(
            {
                _PARTITION_COLUMN: expr(
                    f"CASE {_ROUTE_COLUMN} {' '.join(when_clauses)} END"
                ),
                **masked_columns,
            }
        )
        .drop(*set(df.columns).difference(*(columns for columns, _ in routes.values())))
    )
    if rebalance:
        routed_df = routed_df.hint("rebalance", _ROUTE_COLUMN, _PARTITION_COLUMN)

    observation = Observation()
    count_exprs = (
        f"count_if({_ROUTE_COLUMN} = {route_id}) AS {quote_identifier(dest)}"
        for dest, route_id in route_ids.items()
    )
    observed_df = routed_df.observe(observation, *map(expr, count_exprs))
    create_partitioned_writer(observed_df, _ROUTE_COLUMN, _PARTITION_COLUMN).options(
        **_NO_SUCCESS_FILE_OPTIONS
    ).parquet(path)

    def build_staged_data(dest: str, count: int) -> StagedData:
        schema = StructType(
            [df.schema[name] for name in routes[dest].columns]
        ).toNullable()
        directories = (f"{path}/{_ROUTE_COLUMN}={route_ids[dest]}",) if count else ()
        return StagedData(df.sparkSession, schema, directories, count)

    return {
        dest: build_staged_data(dest, count) for dest, count in observation.get.items()
    }
