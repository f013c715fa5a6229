"""Directory and small-file operations using the Hadoop FileSystem API."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on a local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._new_path(str(location))
        self._system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(path)
        self.uri = self._path.toString()

    def _child(self, name: str):
        return self._new_path(self._path, name)

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def names(self, prefix: str) -> list[str]:
        """Return the sorted names of the entries that start with ``prefix``."""
        return sorted(
            status.getPath().getName()
            for status in self._system.globStatus(self._child(f"{prefix}*"))
        )

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = self._child(f"{name}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._child(name)):
            raise OSError(f"could not create {self.uri}/{name}")

    def move_in(self, source: "Folder", prefix: str) -> None:
        """Move files starting with ``prefix`` from ``source`` into this directory. Safe to retry if interrupted."""
        self._system.mkdirs(self._path)
        for name in source.names(prefix):
            if not self.has(name) and not self._system.rename(
                source._child(name), self._child(name)
            ):
                raise OSError(f"could not move {source.uri}/{name} to {self.uri}")

    def _create_folder(self, name: str):
        path = self._child(name)
        if self._system.exists(path) or not self._system.mkdirs(path):
            raise OSError(f"could not create {self.uri}/{name}")
        return path

    def create_temporary(self, name: str) -> str:
        """Create a subdirectory that is deleted when the application exits, and return its location."""
        path = self._create_folder(name)
        self._system.deleteOnExit(path)
        return path.toString()

    @contextmanager
    def short_lived(self, name: str) -> Iterator[str]:
        """Create a subdirectory that is deleted when the context exits, and yield its location."""
        path = self._create_folder(name)
        try:
            yield path.toString()
        finally:
            self._system.delete(path, True)
