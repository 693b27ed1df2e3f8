"""List folders and manage small marker files through the Hadoop FileSystem that Spark uses for a path."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder on local disk, HDFS or an object store."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rstrip("/").rpartition("/")[2]

    def full_uri(self) -> str:
        """Return the fully qualified URI (scheme and absolute path), which resolves the same way on every node."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        matches = self._file_system.globStatus(self._path) or ()
        return sum(
            self._file_system.getContentSummary(status.getPath()).getLength()
            for status in matches
        )

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def move_to(self, destination: Location) -> None:
        if not self._file_system.rename(self._path, destination._path):
            raise OSError(f"Could not move {self.uri} to {destination.uri}")

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, text: str = "") -> None:
        """Create this file, and fail if it already exists."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())
