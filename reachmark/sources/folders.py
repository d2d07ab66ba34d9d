"""Folder operations on any Hadoop-compatible file system (HDFS, an object store, local disk).

There is deliberately no delete operation: the library retains any data that it replaces.
"""

from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory path accessible to Spark. The directory does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def _hadoop(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{class_name}")

    @cached_property
    def _path(self) -> JavaObject:
        return self._hadoop("Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._file_system.makeQualified(self._path).toString()

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    @property
    def parent(self) -> "Folder":
        """The parent folder."""
        return Folder(self.spark, self.uri().rpartition("/")[0])

    def exists(self) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._file_system.exists(self._path)

    def is_empty(self) -> bool:
        """Return whether the folder is missing or empty."""
        return not (
            self.exists() and self._file_system.listStatusIterator(self._path).hasNext()
        )

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._file_system.mkdirs(self._path)

    def names(self, pattern: str = "*", folders_only: bool = False) -> list[str]:
        """Return the sorted names of the direct children that match the glob pattern."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(
            self._path, self._hadoop("GlobFilter")(pattern)
        )
        matches = (
            entry for entry in entries if not folders_only or entry.isDirectory()
        )
        return sorted(entry.getPath().getName() for entry in matches)

    def touch(self, name: str) -> None:
        """Create an empty file in this folder."""
        self._file_system.create((self / name)._path, False).close()

    def move_to(self, target: "Folder") -> None:
        """Rename the folder. ``target`` must be on the same file system and must not exist."""
        target.parent.create()
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise OSError(f"Could not move {self.path} to {target.path}")
