"""File system operations that Spark's readers and writers do not provide."""

import json
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop-compatible file system. Names are relative to its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str):
        return self._hadoop_path(self / name)

    def has(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._files.exists(self._at(name))

    def entries(self, name: str = "") -> list[str]:
        """List the names directly inside a subfolder. Returns an empty list if it is missing."""
        if not self.has(name):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._at(name))
        )

    def matching(self, pattern: str) -> list[str]:
        """List the names directly inside the folder that match a glob pattern."""
        matches = self._files.globStatus(self._at(pattern)) or []
        return sorted(entry.getPath().getName() for entry in matches)

    def erase(self, name: str) -> None:
        """Recursively delete a subfolder. Use only on folders the caller created in this run."""
        self._files.delete(self._at(name), True)

    def read_json(self, name: str) -> dict:
        """Read and parse a small JSON file."""
        stream = self._files.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add_json(self, name: str, content: dict) -> bool:
        """Atomically create a small JSON file via rename. Returns False if it already exists."""
        temp_path = self._at(f"{name}.{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        return not self.has(name) and self._files.rename(temp_path, self._at(name))
