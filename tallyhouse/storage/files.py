"""Read and write control files on the session's configured file system (HDFS, S3, local)."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Another run committed first. None of this run's changes are visible; retry it."""


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory accessed through Hadoop's ``FileSystem``. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._as_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._as_path(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._system.makeQualified(hadoop_path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._as_path(self.path))

    def has(self, pattern: str) -> bool:
        return bool(self._glob(pattern))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = self._glob(pattern)
        if not statuses:
            return []
        # Concatenate the paths in the JVM to avoid a Py4J round trip per path.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return sorted(
            path.removeprefix(f"{self.path}/") for path in joined_paths.split("\n")
        )

    def read(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create(self, name: str, content: str | bytes) -> None:
        """Create a file atomically, failing if it already exists."""
        target_path = self._child(name)
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise ConcurrentWriteError(f"{self.path}/{name} was written by another run")

    def _glob(self, pattern: str) -> Any:
        return self._system.globStatus(
            self._as_path(f"{escape_glob(self.path)}/{pattern}")
        )

    def _child(self, name: str) -> Any:
        return self._as_path(f"{self.path}/{name}")


class ScratchFolder(Folder):
    """A temporary directory under ``parent``, deleted after its ``with`` block or on JVM exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")
        self._system.mkdirs(self._as_path(self.path))
        self._system.deleteOnExit(self._as_path(self.path))

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info: object) -> None:
        self._system.delete(self._as_path(self.path), True)


class Journal:
    """A commit log with one JSON document per version. The highest version is current."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    @property
    def pattern(self) -> str:
        """The glob pattern that matches all commit files."""
        return f"{escape_glob(self._folder.path)}/[0-9]*.json"

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest version and its document, or ``(0, {})`` before the first commit."""
        commit_files = self._folder.find("[0-9]*.json")
        if not commit_files:
            return 0, {}
        return int(commit_files[-1].removesuffix(".json")), json.loads(
            self._folder.read(commit_files[-1])
        )

    def commit(self, version: int, document: dict[str, Any]) -> None:
        self._folder.create(f"{version:012d}.json", json.dumps(document, default=str))
