"""Directory operations on any Hadoop-compatible file system.

Writers stage output in a ``StagedFolder`` and then rename it into place, so readers never see a
partial write. Like Spark's streaming checkpoints, this requires a file system with atomic rename.
"""

from __future__ import annotations

import uuid

from py4j.java_collections import JavaArray
from pyspark.sql import SparkSession


class Folder:
    """A minimal wrapper around a Hadoop path. Does not support deletion."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(self._hadoop_path).toString()

    def child(self, name: str) -> Folder:
        """Return the child path ``name``, whether or not it exists."""
        return Folder(self.spark, f"{self.path}/{name}")

    def create(self) -> Folder:
        """Create the directory and its parents if they do not exist."""
        if not self._files.mkdirs(self._hadoop_path):
            raise OSError(f"cannot create {self.path}")
        return self

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        paths = self._paths_of(self._files.listStatus(self._hadoop_path))
        names = (path.rpartition("/")[2] for path in paths)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def find(self, pattern: str) -> list[str]:
        """Recursively find paths that match a glob pattern, skipping hidden directories."""
        matches, level = [], self
        while self._files.globStatus(level._hadoop_path):
            matches += self._paths_of(
                self._files.globStatus(level.child(pattern)._hadoop_path)
            )
            level = level.child("[^_.]*")
        return matches

    def _paths_of(self, statuses: JavaArray) -> list[str]:
        """Return the paths in a ``FileStatus`` array, avoiding a JVM round trip per entry."""
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        return joined.split("\0") if joined else []


class StagedFolder(Folder):
    """A uniquely named staging directory that this instance creates and can safely delete."""

    def __init__(self, parent: Folder, prefix: str = "staged"):
        super().__init__(parent.spark, f"{parent.path}/{unique_name(prefix)}")
        self.create()

    def __enter__(self) -> StagedFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()

    def write_file(self, name: str, content: bytes) -> str:
        """Write a small file to the directory and return its path."""
        file = self.child(name)
        stream = self._files.create(file._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return file.path

    def hand_over(self, name: str, target: Folder) -> bool:
        """Move the entry ``name`` to ``target``. Skip and return False if ``target`` exists."""
        if target.exists():
            return False
        self._rename(self.child(name), target)
        return True

    def move_to(self, target: Folder) -> bool:
        """Move this directory to ``target``. Skip and return False if ``target`` exists."""
        if target.exists():
            return False
        self._rename(self, target)
        self.path, self._hadoop_path = target.path, target._hadoop_path
        return True

    def discard(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._hadoop_path, True)

    def discard_on_exit(self) -> StagedFolder:
        """Mark the directory for deletion when the Spark application exits."""
        self._files.deleteOnExit(self._hadoop_path)
        return self

    def _rename(self, source: Folder, target: Folder) -> None:
        self._files.mkdirs(target._hadoop_path.getParent())
        if not self._files.rename(source._hadoop_path, target._hadoop_path):
            raise OSError(f"cannot rename {source.path} to {target.path}")


def unique_name(prefix: str) -> str:
    """Append a random suffix to ``prefix`` to avoid name collisions between runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"
