"""Utilities for small files and folders on any file system accessible to the Spark session."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3"}


def resolve_task_file_system(qualified_path: str) -> tuple[FileSystem, str]:
    """Resolve a `FileStore.qualified` path to an Arrow file system and path for Python tasks, which have no JVM."""
    scheme, _, location = qualified_path.partition(":")
    if scheme == "file":
        return LocalFileSystem(), location
    return FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{location}")


class FileStore:
    """Wrapper around the Hadoop file system for `location`, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of `path`, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """List the entry names in `folder`, or return an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        ]

    def make_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder in `parent` that is deleted when the application exits."""
        folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(folder)
        self._system.deleteOnExit(self._path(folder))
        return self.qualified(folder)

    @contextmanager
    def folder_until_success(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named folder in `parent`, and delete it only if the `with` block succeeds."""
        folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(folder)
        yield self.qualified(folder)
        self._system.delete(self._path(folder), True)

    @contextmanager
    def temporary_marker(self, folder: str, prefix: str) -> Iterator[str]:
        """Create a unique, empty marker file in `folder` for the duration of a `with` block, and yield its name."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        marker = self._path(f"{folder}/{name}")
        self._system.create(marker, False).close()
        try:
            yield name
        finally:
            self._system.delete(marker, False)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raises `FileExistsError` if `path` already exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target` without overwriting an existing path."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(target)
