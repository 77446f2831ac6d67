"""Hadoop FileSystem operations that Spark's readers and writers do not expose."""

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A file or directory on any file system accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, using Spark's default file system for a bare path."""
        return self._files.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """List the entry names in this directory, or an empty list if it does not exist."""
        return [entry.getPath().getName() for entry in self._entries()]

    def matching(self, pattern: str) -> list[str]:
        """List the paths under this directory that match a glob pattern."""
        return [entry.getPath().toString() for entry in self._entries(pattern)]

    def count_matching(self, pattern: str) -> int:
        return len(self._entries(pattern))

    def last_name(self) -> str | None:
        """Return the last entry name in sort order, without fetching the others from the JVM."""
        entries = self._entries()
        return entries[len(entries) - 1].getPath().getName() if len(entries) else None

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        """Create this file atomically. Raise `FileExistsError` if it already exists."""
        temp_file = Location(
            self._spark, f"{self.path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
        )
        with closing(self._files.create(temp_file._path)) as stream:
            stream.write(text.encode())
        if self.exists() or not self._files.rename(temp_file._path, self._path):
            raise FileExistsError(self.path)

    def remove(self) -> None:
        """Delete this directory recursively. Use only on directories created by this run."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete this directory on application exit. Use only on directories created by this run."""
        self._files.deleteOnExit(self._path)

    def _entries(self, pattern: str = "*"):
        """Return the entries as a JVM array. Uses a glob because, unlike a listing, it is sorted."""
        escaped_path = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", self.path)
        return (
            self._files.globStatus(
                Location(self._spark, f"{escaped_path}/{pattern}")._path
            )
            or []
        )
