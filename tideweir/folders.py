"""Path utilities for any Hadoop-compatible file system. Only for path operations and small metadata files."""

from __future__ import annotations

import json
import uuid
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _target(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._target.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._target)

    def is_file(self) -> bool:
        return self._files.isFile(self._target)

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and authority."""
        return self._files.makeQualified(self._target).toUri().toString()

    def qualified(self) -> str:
        """Return the same path as `uri`, but with spaces and other special characters unescaped."""
        return self._files.makeQualified(self._target).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Fetch the listing from the JVM as a single string. With a Py4J call per entry, each table commit
        # would slow down every later batch.
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._target)
        )
        listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory, recursively."""
        return self._files.getContentSummary(self._target).getLength()

    def read_text(self) -> str:
        stream = self._files.open(self._target)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_json(self) -> Any:
        return json.loads(self.read_text())

    def write_json(self, content: Any) -> None:
        """Create this JSON file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_file._target)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        temp_file.rename_to(self)

    def rename_to(self, destination: Location) -> None:
        """Rename this file or directory. The destination must not already exist."""
        if destination.exists() or not self._files.rename(
            self._target, destination._target
        ):
            raise OSError(f"could not rename {self.path} to {destination.path}")

    def remove(self) -> None:
        """Delete this directory recursively. Callers only use this on directories they wrote in the same run."""
        self._files.delete(self._target, True)
