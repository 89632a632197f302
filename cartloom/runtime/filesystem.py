"""File operations missing from the DataFrame API, for any file system that Spark can access."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def names(self, pattern: str) -> list[str]:
        """List the names of the files and directories that match a glob, in ascending order."""
        matches = self._hadoop.globStatus(self._path(pattern)) or []
        return [status.getPath().getName() for status in matches]

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write a new file atomically, so readers never see partial content."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a temporary directory that is deleted when the application exits."""
        temp_dir = f"{parent}/{prefix}-{uuid4().hex}"
        self.make_folder(temp_dir)
        self._hadoop.deleteOnExit(self._path(temp_dir))
        return temp_dir

    @contextmanager
    def short_lived_folder(self, parent: str) -> Iterator[str]:
        """Create a temporary directory that is deleted when the ``with`` block exits."""
        temp_dir = f"{parent}/{uuid4().hex}"
        self.make_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self._hadoop.delete(self._path(temp_dir), True)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")
