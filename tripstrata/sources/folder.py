"""Lightweight metadata operations on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration. Names are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(location)
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = self._files.makeQualified(path).toString()

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._resolve(name))

    def names(self) -> list[str]:
        """List the names of direct children, excluding marker files and hidden entries."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._resolve(""))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write `text` to a new file, failing if the file already exists."""
        stream = self._files.create(self._resolve(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _resolve(self, name: str):
        return self._new_path(self.path(name))


class ManagedFolder(Folder):
    """A directory with a unique random name, so it contains only files written by this run.

    This is the only class in the library that can move or delete files.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def move(self, name: str, target: str) -> bool:
        """Move a child, or the directory itself if `name` is empty, to the path `target`."""
        return self._files.rename(self._resolve(name), self._new_path(target))

    def discard(self, name: str = "") -> None:
        """Recursively delete a child or, by default, the whole directory."""
        self._files.delete(self._resolve(name), True)
