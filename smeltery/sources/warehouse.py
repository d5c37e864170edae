"""Named tables stored as plain Parquet directories that any Spark job can read.

Spark cannot overwrite Parquet that it is reading, and an interrupted overwrite loses the table, so
new rows are first written to a staging directory and then moved in. A merge rewrites only the
partitions that contain its keys. Each table supports one merge job at a time: a commit is rejected
if another job has modified the table since its input was read.

As with any Parquet table, a DataFrame must be consumed before its underlying files are replaced.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from smeltery.concurrency import run_concurrently
from smeltery.filesystem import FileSystem
from smeltery.functions.names import quote_identifier
from smeltery.operators.merge import require_unique, semi_join_keys, anti_join_keys
from smeltery.operators.schemas import merge_schemas
from smeltery.operators.sizes import (
    scale_shuffle_partitions,
    fits_broadcast,
    limit_scan_partition_bytes,
)
from smeltery.scratch import create_scratch_dir
from smeltery.sources.layouts import (
    BUCKETS_CONFIG_KEY,
    DEFAULT_BUCKETS,
    PartitionSpec,
    get_partition_spec,
)
from smeltery.sources.literals import rows_to_parquet
from smeltery.sources.staging import Route, StagedData, read_folders, write_routed
from smeltery.sources.table_folder import (
    REPLACED_DIR,
    SCHEMA_FILE,
    ConcurrentWriteError,
    TableMetadata,
    TableFolder,
    parse_partition_value,
)

SMALL_FILE_BYTES = 16 * 1024 * 1024

TableData = DataFrame | StagedData
CheckCallback = Callable[[], None]

_LOADS_DIR = "_loads"


class MissingTableError(LookupError):
    """Raised when reading a table that does not exist."""


class TableNotEmptyError(ValueError):
    """Raised when attaching external files to a table that already has rows."""


class PartitionSelection(NamedTuple):
    """Complete partitions of a table, selected for a rewrite."""

    table: str
    rows: DataFrame
    files: list[str]
    revision: str


class Warehouse:
    """The tables under a root directory on any file system that Spark can write to.

    Creating an instance caps the session's scan partition size; see `limit_scan_partition_bytes`.
    Reading a large table raises its shuffle partition count; see `scale_shuffle_partitions`.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        limit_scan_partition_bytes(spark)
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.qualified(root)
        self._buckets = int(spark.conf.get(BUCKETS_CONFIG_KEY, str(DEFAULT_BUCKETS)))
        self._folders: dict[str, TableFolder] = {}

    def tables(self) -> list[str]:
        """Return the names of all tables."""
        return list(filter(self.exists, self._files.names(self.root)))

    def written_tables(self) -> list[str]:
        """Return the names of the tables modified through this instance."""
        return [
            table for table, folder in list(self._folders.items()) if folder.written
        ]

    def exists(self, table: str) -> bool:
        """Return whether the table exists, even if it is empty."""
        return self._folder(table).state().header is not None

    def schema(self, table: str) -> StructType:
        """Return the table's schema, excluding the partition column."""
        return self._header(table).schema

    def location(self, table: str) -> str:
        """Return the path of the table's current data, for use with `spark.read.parquet`."""
        return self._header(table).source or self._folder(table).path

    def partitions(self, table: str) -> list[int]:
        """Return the table's partition values in ascending order."""
        return sorted(self._folder(table).state().partitions)

    def read(self, table: str, *run_ids: str) -> DataFrame:
        """Read the table, optionally filtering to `run_ids` and pruning to their partitions."""
        if not run_ids:
            return self._read(table, None)
        load_records = [self._load(table, run_id) for run_id in run_ids]
        partitions = (
            {partition for record in load_records for partition in record[1]}
            if all(load_records)
            else None
        )
        return self._read(table, partitions).filter(col("run_id").isin(*run_ids))

    def count(self, table: str, *run_ids: str) -> int:
        """Count the table's rows, optionally filtering to `run_ids`."""
        return self.read(table, *run_ids).count()

    def loads(self, table: str) -> set[str]:
        """Return the table's committed load IDs. Rewriting its data files does not affect them."""
        loads_dir = f"{self._folder(table).path}/{_LOADS_DIR}"
        names = self._files.names(loads_dir) if self.exists(table) else []
        return {unquote(name.removeprefix("load-")) for name in names}

    def has_load(self, table: str, load: str) -> bool:
        """Return whether `load` has been committed to the table."""
        return self._load(table, load) is not None

    def replaced_files(self, table: str) -> list[str]:
        """List the table's superseded data files. They are safe to delete while no job runs."""
        replaced_dir = f"{self.root}/{REPLACED_DIR}/{table}"
        names = self._files.names(replaced_dir)
        return [f"{replaced_dir}/{name}" for name in names if name.endswith(".parquet")]

    def create_views(self) -> None:
        """Register the current snapshot of each table as a temporary view of the same name."""
        for table in self.tables():
            self.read(table).createOrReplaceTempView(table)

    def register(self, database: str) -> None:
        """Register every table in a Spark catalog database, for readers without this package.

        The entries are views over the table directories, so they pick up new rows and columns
        without a refresh. Attached tables are copied in first.
        """
        escaped_root = self.root.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION '{escaped_root}/_views'"
        )
        for table in self.tables():
            self.copy_in(table)
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {quote_identifier(database)}.{quote_identifier(table)} WITH SCHEMA EVOLUTION "
                f"AS SELECT * FROM parquet.{quote_identifier(self.location(table))}"
            )

    def select(
        self, table: str, partitions: Collection[int] | None = None
    ) -> PartitionSelection:
        """Select partitions (all by default). Attached or unpartitioned tables are read in full."""
        revision = self._folder(table).state().revision
        metadata = self._header(table)
        df = self._read(table, partitions)
        depth = 2 if metadata.layout else 1
        uris = [] if metadata.source else df.inputFiles()
        files = (unquote("/".join(uri.split("/")[-depth:])) for uri in uris)
        return PartitionSelection(
            table, df, [name for name in files if name != SCHEMA_FILE], revision
        )

    def holding(
        self, table: str, keys_df: DataFrame, key: Column | str
    ) -> PartitionSelection:
        """Select the partitions containing rows whose `key` is in the single-column `keys_df`.

        Buckets are computed directly from the keys. Other layouts require one scan of the key.
        """
        revision, (_, partition_spec, source) = self._folder(
            table
        ).state().revision, self._header(table)
        if source or not self.partitions(table):
            return self.select(table)
        if isinstance(key, str) and key == partition_spec.key:
            matched_df = keys_df.toDF(key)
        else:
            # Switching to a broadcast join after both sides are shuffled only adds driver load.
            keys_df = keys_df if fits_broadcast(keys_df) else keys_df.hint("merge")
            matched_df = semi_join_keys(
                self.read(table), keys_df, col(key) if isinstance(key, str) else key
            )
        partitions = {
            partition
            for (partition,) in matched_df.selectExpr(partition_spec.sql)
            .distinct()
            .collect()
        }
        return self.select(table, partitions)._replace(revision=revision)

    def route(self, table: str | None, columns: Sequence[str]) -> Route:
        """Build a staging route for `table`. Pass None for rows with no target table."""
        return Route(columns, table and self._layout(table))

    def stage(
        self, table: str, data: TableData, gather: bool | None = None
    ) -> StagedData:
        """Stage data using the table's partition spec, without committing it."""
        if isinstance(data, StagedData):
            return data
        routes = {"all": self.route(table, data.columns)}
        return self.stage_routed(data, lit("all"), routes, gather)["all"]

    def stage_routed(
        self,
        df: DataFrame,
        route_col: Column,
        routes: Mapping[str, Route],
        gather: bool | None = None,
    ) -> dict[str, StagedData]:
        """Stage rows for several tables in one pass, shuffling by default if any is partitioned."""
        if gather is None:
            gather = any(partition_spec for _, partition_spec in routes.values())
        staging_dir = create_scratch_dir(self.spark, f"{self.root}/_staged")
        return write_routed(df, f"{staging_dir}/rows", route_col, routes, gather)

    def create(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(table):
            with self._folder(table).claimed():
                if not self.exists(table):
                    self._switch(table, [], StagedData(self.spark, schema))

    def attach(self, table: str, path: str) -> None:
        """Attach external Parquet files as a table. They are read in place until the first write
        to the table copies them in; the source files are never modified.
        """
        if self.exists(table) and not self.read(table).isEmpty():
            raise TableNotEmptyError(f"{table} has rows already")
        empty_data = StagedData(self.spark, self.spark.read.parquet(path).schema)
        source = FileSystem(self.spark, path).qualified(path)
        with self._folder(table).claimed():
            self._switch(
                table, self._data_files(table), empty_data, widened=False, source=source
            )

    def copy_in(self, table: str) -> None:
        """Copy an attached table's data into the warehouse. This is a no-op for other tables.

        Time-partitioned tables are copied without a shuffle, so source files that span many
        partitions produce small files; see `compact`.
        """
        with self._folder(table).rewriting:
            if self.exists(table) and self._header(table).source:
                selection = self.select(table)
                partition_spec = self._layout(table)
                gather = partition_spec is not None and not partition_spec.follows_time
                self.rewrite(selection, self.stage(table, selection.rows, gather))

    def prepare_merge(self, table: str) -> None:
        """Copy in an attached time-partitioned table so merges shuffle only affected partitions."""
        if (partition_spec := self._layout(table)) and partition_spec.follows_time:
            self.copy_in(table)

    def replace(self, table: str, data: TableData, load: str | None = None) -> int:
        """Create a table or overwrite its data and schema. Return the number of rows written."""
        staged = self.stage(table, data)
        with self._folder(table).claimed():
            self._switch(table, self._data_files(table), staged, [load], widened=False)
        return staged.count

    def rewrite(
        self, selection: PartitionSelection, data: TableData, loads: Iterable[str] = ()
    ) -> None:
        """Replace the selected partitions with `data`, evolving the schema as needed."""
        staged = self.stage(selection.table, data)
        folder = self._folder(selection.table)
        with folder.claimed():
            if folder.state().revision != selection.revision:
                raise ConcurrentWriteError(
                    f"{selection.table} has been changed by another job"
                )
            self._switch(selection.table, selection.files, staged, loads)

    def update(self, table: str, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the whole table with the result of applying `transform` to it."""
        with self._folder(table).rewriting:
            selection = self.select(table)
            self.rewrite(selection, transform(selection.rows))

    def append(
        self,
        table: str,
        data: TableData,
        load: str | None = None,
        *checks: CheckCallback,
    ) -> int:
        """Append rows and return their count, creating the table or evolving its schema as needed.

        Appends are idempotent per `load`, so a restarted run or replayed micro-batch adds no
        duplicates. Empty input leaves an existing table unchanged.
        The `checks` run concurrently with staging; if any raises, no rows are appended.
        """
        if load_record := self._load(table, load):
            run_concurrently(self.spark, checks)
            return load_record[0]
        jobs = [
            partial(self._stage_arriving, table, data),
            partial(self.copy_in, table),
            *checks,
        ]
        staged, *_ = run_concurrently(self.spark, jobs)
        if not staged.count:
            self.create(table, staged.schema)
            return 0
        with self._folder(table).claimed():
            if not self._load(table, load):
                self._switch(table, [], staged, [load])
        return staged.count

    def append_row(
        self, table: str, schema: StructType, values: Mapping[str, object]
    ) -> None:
        """Append one row of literals to an unpartitioned table, writing it without a Spark job."""
        self.create(table, schema)
        self.copy_in(table)
        file_path = f"{self._folder(table).path}/{uuid.uuid4().hex}.parquet"
        self._files.publish(file_path, rows_to_parquet(schema, values))

    def upsert(self, table: str, data: TableData, key: str) -> int:
        """Upsert rows by `key` and return the number of incoming rows.

        Raises `DuplicateKeyError` and leaves the table unchanged if `data` has duplicate keys.
        """
        keys_df = (data.read() if isinstance(data, StagedData) else data).select(key)
        return self._exchange(
            table, keys_df, key, data, partial(require_unique, keys_df, key)
        )

    def replace_keys(
        self, table: str, keys_df: DataFrame, key: str, data: TableData
    ) -> None:
        """Delete all rows whose `key` is in the single-column `keys_df`, and insert `data`."""
        self._exchange(table, keys_df, key, data)

    def clear(self, table: str) -> None:
        """Truncate a table and delete its load records, keeping its schema."""
        with self._folder(table).claimed():
            files_to_remove = [
                *self._data_files(table),
                *map(_get_load_record_path, self.loads(table)),
            ]
            self._switch(
                table, files_to_remove, StagedData(self.spark, self.schema(table))
            )

    def compact(self, table: str, allowed: int = 1) -> None:
        """Compact partitions that exceed the target file count for their size by over `allowed`.

        Rows and load records are unchanged. Compaction is abandoned on a concurrent write.
        """
        folder = self._folder(table)
        with folder.rewriting:
            fragmented_partitions = [
                partition
                for partition, path in self._partition_paths(table).items()
                if (excess_files := len(self._files.names(path)) - allowed) > 0
                and excess_files > self._files.size(path) // SMALL_FILE_BYTES
            ]
            if not fragmented_partitions:
                return
            selection = self.select(table, fragmented_partitions)
            try:
                self.rewrite(selection, self.stage(table, selection.rows, gather=True))
            except Exception:
                if folder.state().revision == selection.revision:
                    raise

    def _folder(self, table: str) -> TableFolder:
        return self._folders.setdefault(
            table, TableFolder(self._files, self.root, table)
        )

    def _header(self, table: str) -> TableMetadata:
        metadata = self._folder(table).state().header
        if metadata is None:
            raise MissingTableError(f"there is no table {table} in {self.root}")
        return metadata

    def _layout(self, table: str) -> PartitionSpec | None:
        metadata = self._folder(table).state().header
        return metadata.layout if metadata else get_partition_spec(table, self._buckets)

    def _partition_paths(self, table: str) -> dict[int, str]:
        partition_spec = self._layout(table)
        path = self._folder(table).path
        if partition_spec is None:
            return {0: path}
        return {
            partition: f"{path}/{partition_spec.column}={partition}"
            for partition in self.partitions(table)
        }

    def _data_files(self, table: str) -> list[str]:
        paths = self._partition_paths(table).values()
        prefix = f"{self._folder(table).path}/"
        files = (f"{path}/{name}" for path in paths for name in self._files.names(path))
        return [file.removeprefix(prefix) for file in files]

    def _read(self, table: str, partitions: Collection[int] | None) -> DataFrame:
        schema, partition_spec, source = self._header(table)
        if source:
            return scale_shuffle_partitions(
                self.spark.read.schema(schema).parquet(source)
            )
        paths = self._partition_paths(table)
        if partition_spec and partitions is not None:
            paths = {
                partition: path
                for partition, path in paths.items()
                if partition in partitions
            }
        return read_folders(self.spark, schema, list(paths.values()))

    def _load(self, table: str, load: str | None) -> tuple[int, list[int]] | None:
        """Return a load's row count and target partitions, or None if it is not committed."""
        if load is None or not self.exists(table):
            return None
        record_path = f"{self._folder(table).path}/{_get_load_record_path(load)}"
        return (
            json.loads(self._files.read(record_path))
            if self._files.exists(record_path)
            else None
        )

    def _stage_arriving(self, table: str, data: TableData) -> StagedData:
        partition_spec = self._layout(table)
        return self.stage(
            table,
            data,
            gather=partition_spec is not None and not partition_spec.follows_loads,
        )

    def _exchange(
        self,
        table: str,
        keys_df: DataFrame,
        key: str,
        data: TableData,
        *checks: CheckCallback,
    ) -> int:
        def stage_unmatched_rows() -> tuple[PartitionSelection, StagedData]:
            self.prepare_merge(table)
            selection = self.holding(table, keys_df, key)
            if not selection.files and not self._header(table).source:
                return selection, StagedData(self.spark, selection.rows.schema)
            # The table's own files are already partitioned, so their rows need no shuffle.
            unmatched_df = anti_join_keys(selection.rows, keys_df, col(key))
            return selection, self.stage(
                table, unmatched_df, gather=False if selection.files else None
            )

        self.create(table, data.schema)
        jobs = [stage_unmatched_rows, partial(self.stage, table, data), *checks]
        (selection, unmatched), incoming, *_ = run_concurrently(self.spark, jobs)
        self.rewrite(selection, unmatched + incoming)
        return incoming.count

    def _switch(
        self,
        table: str,
        files_to_remove: Sequence[str],
        staged: StagedData,
        loads: Iterable[str | None] = (),
        widened: bool = True,
        source: str | None = None,
    ) -> None:
        old_metadata = self._folder(table).state().header
        metadata_files = {}
        schema = (
            merge_schemas(old_metadata.schema, staged.schema)
            if old_metadata and widened
            else staged.schema
        )
        partition_spec = (
            old_metadata.layout
            if old_metadata
            else get_partition_spec(table, self._buckets)
        )
        if (
            new_metadata := TableMetadata(schema, partition_spec, source)
        ) != old_metadata:
            metadata_files[SCHEMA_FILE] = new_metadata.as_parquet()
        if loads := [load for load in loads if load is not None]:
            names = {
                name for folder in staged.folders for name in self._files.names(folder)
            }
            load_record = json.dumps(
                [staged.count, sorted(map(parse_partition_value, names))]
            )
            metadata_files |= dict.fromkeys(
                map(_get_load_record_path, loads), load_record.encode()
            )
        self._folder(table).switch(
            files_to_remove, staged.folders, partition_spec, metadata_files
        )


def _get_load_record_path(load: str) -> str:
    return f"{_LOADS_DIR}/load-{quote(load, safe='')}"
