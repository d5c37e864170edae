"""A table's directory layout and the commit protocol that adds and removes its files.

    <root>/fact_orders/order_month=202501/*.parquet    current data only
    <root>/fact_orders/_common_metadata                the schema, where Parquet readers expect it
    <root>/fact_orders/_loads/<load>                   one marker file per completed load
    <root>/_replaced/fact_orders/                      replaced files written by earlier processes

A commit (`switch`) is a series of renames. They are recorded in a manifest first, so if the writer
fails midway, the next process to open the table completes them. Only one writer commits at a time.
"""

from __future__ import annotations

import io
import json
import random
import threading
import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltery.filesystem import FileSystem
from smeltery.sources.layouts import PartitionSpec

SCHEMA_FILE = "_common_metadata"
REPLACED_DIR = "_replaced"
PATIENCE_SECONDS = 30
ABANDONED_AFTER_SECONDS = 300

_CLAIM = "_writer-"
_REVISION = "_revision-"
_MOVES = "moves.json"
_SPARK_SCHEMA = b"org.apache.spark.sql.parquet.row.metadata"
_SETTINGS = b"smeltery"


class ConcurrentWriteError(RuntimeError):
    """Another job is modifying the table, or has modified it since this job read it."""


class TableMetadata(NamedTuple):
    """A table's schema and partition spec, plus its `source` while the data is stored elsewhere."""

    schema: StructType
    layout: PartitionSpec | None
    source: str | None = None

    @classmethod
    def from_parquet(cls, content: bytes) -> TableMetadata:
        metadata = pq.read_metadata(io.BytesIO(content)).metadata
        spec_fields, source = json.loads(metadata[_SETTINGS])
        schema = StructType.fromJson(json.loads(metadata[_SPARK_SCHEMA]))
        return cls(schema, spec_fields and PartitionSpec(*spec_fields), source)

    def as_parquet(self) -> bytes:
        schema = self.schema.toNullable()
        buffer = io.BytesIO()
        metadata = {
            _SPARK_SCHEMA: schema.json(),
            _SETTINGS: json.dumps([self.layout, self.source]),
        }
        pq.write_metadata(to_arrow_schema(schema).with_metadata(metadata), buffer)
        return buffer.getvalue()


class TableState(NamedTuple):
    """A table's metadata, revision (new on every commit) and partitions; empty if no table."""

    header: TableMetadata | None = None
    revision: str | None = None
    partitions: tuple[int, ...] = ()


class TableFolder:
    """Manages one table's files. All file names are relative to `path`."""

    def __init__(self, files: FileSystem, root: str, table: str) -> None:
        self.path = f"{root}/{table}"
        self.written: set[str] = set()
        # Serializes table rewrites across threads of the same job.
        self.rewriting = threading.RLock()
        self._files = files
        self._root = root
        self._table = table
        self._lock = threading.RLock()
        self._claim: str | None = None
        self._state = TableState()

    def state(self) -> TableState:
        """Return a consistent snapshot of the table state, with no partially applied commit."""
        with self._lock:
            # A commit removes the revision file first, so the cached state is valid while it exists.
            if self._state.revision and self._files.exists(
                f"{self.path}/{self._state.revision}"
            ):
                return self._state
            names = self._files.names(self.path, "[!.]*")
            names = [name for name in names if name.startswith("_") or "=" in name]
            revision = next(
                (name for name in names if name.startswith(_REVISION)), None
            )
            is_consistent = revision and not any(
                name.startswith(_CLAIM) for name in names
            )
            if names and not is_consistent and not self._claim:
                with self.claimed():
                    return self.state()
            if revision is None:
                return TableState()
            metadata = TableMetadata.from_parquet(
                self._files.read(f"{self.path}/{SCHEMA_FILE}")
            )
            partitions = tuple(
                parse_partition_value(name) for name in names if "=" in name
            )
            self._state = TableState(metadata, revision, partitions)
            return self._state

    @contextmanager
    def claimed(self) -> Iterator[None]:
        """Briefly hold the table's exclusive write lock, allowing one call to `switch`.

        Each writer creates its own lock directory and then checks for others. If two overlap, at
        least one sees the other and backs off, so no atomic file operation is required.
        """
        with self._lock:
            lock_name, stale_locks = self._wait_for_turn()
            self._claim = lock_name
            try:
                for stale_lock in stale_locks:
                    self._make_moves(stale_lock)
                    replaced_path = f"{self._root}/{self._put_aside(stale_lock)}"
                    self._files.move(f"{self.path}/{stale_lock}", replaced_path)
                yield
            finally:
                self._claim = None
                if self._files.exists(f"{self.path}/{lock_name}/{_MOVES}"):
                    self._state = TableState()
                    self._files.touch(f"{self.path}/{lock_name}", 0)
                else:
                    self._files.remove_own(f"{self.path}/{lock_name}")

    def switch(
        self,
        to_remove: Sequence[str],
        staged_dirs: Sequence[str],
        partition_spec: PartitionSpec | None,
        small_files: Mapping[str, bytes],
    ) -> None:
        """Commit a change: remove `to_remove`, then add the files in `staged_dirs` and `small_files`.

        Removed files are deleted if this instance wrote them, otherwise moved to `REPLACED_DIR`.
        """
        work_dir = f"{self._table}/{self._claim}"
        to_add = list(self._gathered(staged_dirs, partition_spec))
        for index, (name, content) in enumerate(small_files.items()):
            self._files.write(f"{self._root}/{work_dir}/small-{index}", content)
            to_add.append((f"small-{index}", name))
        to_add.append((_MOVES, f"{_REVISION}{uuid.uuid4().hex}"))
        overwritten = (
            name for name in small_files if self._files.exists(f"{self.path}/{name}")
        )
        to_remove = filter(None, [self.state().revision, *to_remove, *overwritten])
        replaced_paths = {name: self._put_aside(name) for name in to_remove}

        moves = [
            (f"{self._table}/{name}", target) for name, target in replaced_paths.items()
        ]
        moves += [
            (f"{work_dir}/{source}", f"{self._table}/{name}") for source, name in to_add
        ]
        self._files.publish(
            f"{self._root}/{work_dir}/{_MOVES}", json.dumps(moves).encode()
        )
        self._make_moves(self._claim)
        for name in self.written.intersection(replaced_paths):
            self._files.remove_own(f"{self._root}/{replaced_paths[name]}")
        self.written = self.written.difference(replaced_paths).union(
            name for _, name in to_add
        )

    def _wait_for_turn(self) -> tuple[str, list[str]]:
        """Acquire the write lock and return its name, along with any stale locks."""
        deadline = time.monotonic() + PATIENCE_SECONDS
        while True:
            lock_name = f"{_CLAIM}{uuid.uuid4().hex}"
            self._files.make_folder(f"{self.path}/{lock_name}")
            lock_mtimes = self._files.modified(self.path, f"{_CLAIM}*")
            now = lock_mtimes.pop(lock_name)
            if all(
                now - last_heartbeat > ABANDONED_AFTER_SECONDS
                for last_heartbeat in lock_mtimes.values()
            ):
                return lock_name, list(lock_mtimes)
            self._files.remove_own(f"{self.path}/{lock_name}")
            if time.monotonic() >= deadline:
                raise ConcurrentWriteError(
                    f"another job is changing {self._table}; if it was killed, "
                    f"its claim ends after {ABANDONED_AFTER_SECONDS} seconds"
                )
            time.sleep(random.uniform(0.01, 0.2))

    def _gathered(
        self, staged_dirs: Sequence[str], partition_spec: PartitionSpec | None
    ) -> Iterator[tuple[str, str]]:
        """Move staged data into the lock directory, where it survives a crash, and yield each
        file's (source, target) paths.
        """
        work_dir = f"{self.path}/{self._claim}"
        for index, staged_dir in enumerate(staged_dirs):
            self._files.move(staged_dir, f"{work_dir}/{index}")
            for partition in self._files.names(f"{work_dir}/{index}"):
                self._files.touch(work_dir, time.time())
                partition_prefix = (
                    f"{partition_spec.column}={parse_partition_value(partition)}/"
                    if partition_spec
                    else ""
                )
                for file in self._files.names(f"{work_dir}/{index}/{partition}"):
                    yield f"{index}/{partition}/{file}", f"{partition_prefix}{uuid.uuid4().hex}.parquet"

    def _put_aside(self, name: str) -> str:
        commit_id = self._claim.removeprefix(_CLAIM)
        return f"{REPLACED_DIR}/{self._table}/{commit_id}-{name.replace('/', '-')}"

    def _make_moves(self, lock_name: str) -> None:
        """Apply any pending renames in the lock directory's manifest."""
        if not self._files.exists(manifest_path := f"{self.path}/{lock_name}/{_MOVES}"):
            return
        for index, (source, target) in enumerate(
            json.loads(self._files.read(manifest_path))
        ):
            if index % 100 == 99:
                self._files.touch(f"{self.path}/{self._claim}", time.time())
            try:
                self._files.move(f"{self._root}/{source}", f"{self._root}/{target}")
            except FileExistsError:
                continue


def parse_partition_value(folder: str) -> int:
    """Parse the partition value from a directory name such as `order_month=202501`."""
    return int(folder.partition("=")[2])
