"""Helpers for small files and directories on any Hadoop-compatible file system."""

import copy
import json

from pyspark.sql import SparkSession

_HADOOP_PATH = "org.apache.hadoop.fs.Path"


class Location:
    """A Hadoop path wrapper for small, non-DataFrame files such as reports and commit records."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._path = getattr(spark._jvm, _HADOOP_PATH)(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        child = copy.copy(self)
        child.path, child._path = f"{self.path}/{name}", self._path.suffix(f"/{name}")
        return child

    def uri(self) -> str:
        """Return the fully qualified URI."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def write_json(self, value: object) -> None:
        self.write_text(json.dumps(value, indent=2))

    def remove(self) -> None:
        """Delete this path recursively. Use only on directories created by the current run."""
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark this path for deletion on application exit. Use only on directories created by the current run."""
        self._fs.deleteOnExit(self._path)

    def publish_as(self, target: "Location") -> None:
        """Rename this completed file or directory to ``target``, which must not already exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"{target.path} was written by another job")
