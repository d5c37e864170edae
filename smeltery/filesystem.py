"""File operations not covered by the DataFrame API, for any file system Spark supports."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager, suppress
from fnmatch import fnmatchcase
from pathlib import Path

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession

MOUNTED_SCHEME = "file"


class FileSystem:
    """Client for the file system at a given location, using the Spark session's credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._hadoop = _HadoopFileSystem(spark, location)
        scheme = self._hadoop.files.getUri().getScheme()
        is_mounted = scheme == MOUNTED_SCHEME and os.name == "posix"
        self._access = _LocalFileSystem() if is_mounted else self._hadoop

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._hadoop.files.makeQualified(self._hadoop.path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        return self._access.exists(path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._hadoop.files.getContentSummary(self._hadoop.path(path)).getLength()

    def names(self, directory: str, pattern: str = "[!._]*") -> list[str]:
        """Return the sorted entry names matching `pattern`, excluding hidden entries by default.

        Returns an empty list if the directory does not exist.
        """
        names = self._access.names(directory) if self.exists(directory) else []
        return sorted(name for name in names if fnmatchcase(name, pattern))

    def modified(self, directory: str, pattern: str) -> dict[str, float]:
        """Map each entry name matching `pattern` to its modification time in epoch seconds."""
        return self._access.modified(directory, pattern)

    def touch(self, path: str, seconds: float) -> None:
        """Set the modification time of a file or directory."""
        self._access.touch(path, seconds)

    def make_folder(self, directory: str) -> None:
        """Create a directory and any missing parents."""
        self._access.make_folder(directory)

    def move(self, source: str, target: str) -> None:
        """Move a file or directory, creating the target's parents. Fails if the target exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(target.rpartition("/")[0])
        self._access.rename(source, target)

    def read(self, path: str) -> bytes:
        """Read a small file into memory."""
        return self._access.read(path)

    def write(self, path: str, content: bytes) -> None:
        """Write a small file, creating parent directories. Fails if the file exists."""
        self._access.write(path, content)

    def remove_own(self, path: str) -> None:
        """Recursively delete a path. Use only for paths the caller created in this process."""
        self._hadoop.files.delete(self._hadoop.path(path), True)

    def publish(self, path: str, content: bytes) -> None:
        """Write a small file atomically so readers never see partial content."""
        directory, _, name = path.rpartition("/")
        temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
        self.write(temp_path, content)
        self.move(temp_path, path)

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named directory that is deleted when the context exits."""
        directory = self.application_folder(parent)
        try:
            yield directory
        finally:
            self.remove_own(directory)
            self._hadoop.files.cancelDeleteOnExit(self._hadoop.path(directory))

    def application_folder(self, parent: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        directory = self.qualified(f"{parent}/smeltery-{uuid.uuid4().hex}")
        self.make_folder(directory)
        self._hadoop.files.deleteOnExit(self._hadoop.path(directory))
        return directory


class _HadoopFileSystem:
    """Backend for any Hadoop-compatible file system, accessed through the session's JVM."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self.path = self._java("org.apache.hadoop.fs.Path")
        self.files = self.path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self.files.exists(self.path(path))

    def names(self, directory: str) -> list[str]:
        # Join the paths in the JVM so the number of Py4J calls is independent of directory size.
        entries = self.files.listStatus(self.path(directory))
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        joined_paths = (
            self._java("scala.collection.mutable.ArraySeq").make(paths).mkString("\0")
        )
        return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]

    def modified(self, directory: str, pattern: str) -> dict[str, float]:
        glob_filter = self._java("org.apache.hadoop.fs.GlobFilter")(pattern)
        entries = self.files.listStatus(self.path(directory), glob_filter)
        return {
            entry.getPath().getName(): entry.getModificationTime() / 1000
            for entry in entries
        }

    def touch(self, path: str, seconds: float) -> None:
        self.files.setTimes(self.path(path), int(seconds * 1000), -1)

    def make_folder(self, directory: str) -> None:
        self.files.mkdirs(self.path(directory))

    def rename(self, source: str, target: str) -> None:
        if not self.files.rename(self.path(source), self.path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def read(self, path: str) -> bytes:
        with closing(self.files.open(self.path(path))) as stream:
            return bytes(stream.readAllBytes())

    def write(self, path: str, content: bytes) -> None:
        with closing(self.files.create(self.path(path), False)) as stream:
            stream.write(content)

    def _java(self, name: str) -> JavaClass:
        return getattr(self._jvm, name)


class _LocalFileSystem:
    """Backend for local or mounted disks, where Hadoop may spawn a process per file it creates."""

    def exists(self, path: str) -> bool:
        return _to_local_path(path).exists()

    def names(self, directory: str) -> list[str]:
        return os.listdir(_to_local_path(directory))

    def modified(self, directory: str, pattern: str) -> dict[str, float]:
        mtimes = {}
        for entry in _to_local_path(directory).glob(pattern):
            with suppress(FileNotFoundError):
                mtimes[entry.name] = entry.stat().st_mtime
        return mtimes

    def touch(self, path: str, seconds: float) -> None:
        os.utime(_to_local_path(path), (seconds, seconds))

    def make_folder(self, directory: str) -> None:
        _to_local_path(directory).mkdir(parents=True, exist_ok=True)

    def rename(self, source: str, target: str) -> None:
        src = _to_local_path(source)
        dst = _to_local_path(target)
        src.rename(dst)
        # Hadoop writes a .crc checksum next to each file and verifies it on read, so move it too.
        with suppress(FileNotFoundError):
            src.with_name(f".{src.name}.crc").rename(dst.with_name(f".{dst.name}.crc"))

    def read(self, path: str) -> bytes:
        return _to_local_path(path).read_bytes()

    def write(self, path: str, content: bytes) -> None:
        self.make_folder(path.rpartition("/")[0])
        with _to_local_path(path).open("xb") as file:
            file.write(content)


def _to_local_path(path: str) -> Path:
    """Strip the scheme and host from a Hadoop path. Unlike a URI, it is not percent-encoded."""
    return Path(re.sub(rf"^{MOUNTED_SCHEME}:(//[^/]*)?", "", path))
