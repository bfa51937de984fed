"""Hadoop file system operations that Spark's readers and writers do not provide."""

import posixpath
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

# Excludes names starting with "_" or ".", which Spark's readers treat as hidden.
VISIBLE_FILES_GLOB = "[^_.]*"


class LayoutError(ValueError):
    """A directory contains data in an incompatible layout that a write would hide or corrupt."""


class SharedPath:
    """A Hadoop path whose file system is resolved from its URI scheme or the cluster default."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._file_system.isFile(self._hadoop_path)

    def _matches(self, pattern: str) -> Sequence:
        return self._file_system.globStatus((self / pattern)._hadoop_path) or []

    def count(self, pattern: str) -> int:
        """Count the entries in this directory that match a glob pattern."""
        return len(self._matches(pattern))

    def names(self, pattern: str) -> Iterator[str]:
        """Yield the names in this directory that match a glob pattern, in descending order."""
        matches = self._matches(pattern)
        return (
            matches[index].getPath().getName()
            for index in reversed(range(len(matches)))
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in lexicographic order, or ``None`` if nothing matches."""
        return next(self.names(pattern), None)

    def modified(self) -> int:
        """Return the modification time in epoch milliseconds."""
        return self._file_system.getFileStatus(self._hadoop_path).getModificationTime()

    def set_modified(self, millis: int) -> None:
        """Set the modification time. This is a silent no-op on object stores."""
        self._file_system.setTimes(self._hadoop_path, millis, -1)

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        if not self._file_system.mkdirs(self._hadoop_path):
            raise OSError(f"Could not create {self.path}.")

    def draft(self) -> "SharedPath":
        """Return a unique sibling path for staging, hidden from Spark's readers."""
        return SharedPath(
            self.spark,
            posixpath.join(posixpath.dirname(self.path), f"_draft-{uuid.uuid4().hex}"),
        )

    def rename(self, target: "SharedPath") -> None:
        """Atomically rename this directory to ``target``, which must not exist."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"Could not publish {self.path} as {target.path}.")

    def discard(self) -> None:
        """Delete this directory recursively. Use only on directories written by the current run."""
        self._file_system.delete(self._hadoop_path, True)
        self._file_system.cancelDeleteOnExit(self._hadoop_path)

    def make_temporary(self) -> None:
        """Create this directory, which must not exist, and mark it for deletion on application exit."""
        if self.exists() or not self._file_system.mkdirs(self._hadoop_path):
            raise OSError(f"Could not create {self.path}.")
        self._file_system.deleteOnExit(self._hadoop_path)


def write_atomically(
    df: DataFrame, target: SharedPath, partition_by: Sequence[str] = ()
) -> None:
    """Write ``df`` as Parquet to a staging directory, then atomically rename it to ``target``."""
    staging_dir = target.draft()
    df.write.parquet(staging_dir.path, partitionBy=list(partition_by))
    staging_dir.rename(target)
