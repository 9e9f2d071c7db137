"""File system operations through Spark's Hadoop FileSystem client."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from lanewise.errors import InputError, OutputError, explained_as

_PARQUET_MAGIC = int.from_bytes(b"PAR1", "big")


@dataclass(frozen=True)
class DataFile:
    """Metadata for a data file visible to Spark."""

    path: str
    size: int
    modified_ms: int


class Location:
    """A file, directory or glob pattern; ``location / "name"`` returns a child path."""

    def __init__(
        self, spark: SparkSession, path: str, file_system: JavaObject | None = None
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self._fs = file_system or self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}", self._fs)

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._fs.isFile(self._hadoop_path)

    def is_complete(self) -> bool:
        """Return whether this directory has the ``_SUCCESS`` marker of a completed write."""
        return (self / "_SUCCESS").exists()

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._fs.mkdirs(self._hadoop_path)

    def mark_complete(self) -> None:
        """Add a ``_SUCCESS`` marker so a partition of a completed write can be used as a standalone table."""
        self._fs.createNewFile((self / "_SUCCESS")._hadoop_path)

    def names(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it is not a directory."""
        if not self._fs.isDirectory(self._hadoop_path):
            return []
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._hadoop_path)
        ]

    def size(self) -> int:
        """Return the total size in bytes of this path and its descendants."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def contains(self, other: Location) -> bool:
        """Return whether ``other`` is this path or one of its descendants."""
        return other._qualified().startswith(self._qualified())

    def data_files(self) -> Iterator[DataFile]:
        """Lazily yield the files at or under this path, skipping those that Spark treats as hidden."""
        matches = self._fs.globStatus(self._hadoop_path)
        if not matches:
            raise InputError(f"'{self.path}' does not exist")
        for match in matches:
            yield from self._walk(match)

    def holds_parquet(self) -> bool:
        """Return whether the data is Parquet rather than text, based on the first non-empty file."""
        with explained_as(InputError, f"'{self.path}' cannot be read"):
            first_file = next((file for file in self.data_files() if file.size), None)
            if first_file is None:
                raise InputError(f"'{self.path}' is empty")
            return first_file.path.endswith(".parquet") or (
                first_file.size >= 4
                and Location(self.spark, first_file.path)._first_word()
                == _PARQUET_MAGIC
            )

    def move_to(self, target: Location) -> None:
        """Rename this directory to ``target``, which must not exist yet."""
        self._fs.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._fs.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OutputError(f"'{self.path}' cannot be moved to '{target.path}'")

    def remove_own(self) -> None:
        """Delete this directory recursively. Use only on directories the caller created in this run."""
        self._fs.delete(self._hadoop_path, True)

    def remove_own_at_exit(self) -> None:
        """Like :meth:`remove_own`, but deferred until the application exits."""
        self._fs.deleteOnExit(self._hadoop_path)

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    def _qualified(self) -> str:
        return self._fs.makeQualified(self._hadoop_path).toString().rstrip("/") + "/"

    def _first_word(self) -> int:
        stream = self._fs.open(self._hadoop_path)
        try:
            return stream.readInt()
        finally:
            stream.close()

    def _walk(self, status: JavaObject) -> Iterator[DataFile]:
        if status.isFile():
            yield DataFile(
                status.getPath().toString(),
                status.getLen(),
                status.getModificationTime(),
            )
            return
        for child in self._fs.listStatus(status.getPath()):
            if not child.getPath().getName().startswith(("_", ".")):
                yield from self._walk(child)
