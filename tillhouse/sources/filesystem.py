"""Small-file access through the Hadoop FileSystem API, so that paths resolve the same way as in Spark."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A path on any file system that the session can access."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._make_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the absolute path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted entry names of this directory, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def remove(self) -> None:
        """Delete the directory recursively. Only use this on temporary directories that the caller has just created."""
        self._fs.delete(self._path, True)

    def read_text(self) -> str:
        """Read the entire file as text."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically; raise ``FileExistsError`` if it already exists."""
        temp_path = self._make_path(
            self._path.getParent(), f".pending-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self.qualified())
