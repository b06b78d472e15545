"""File utilities for any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` against the file system's working directory if it is relative."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        path if hadoop_path.isAbsolute() else fs.makeQualified(hadoop_path).toString()
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists. File system errors are raised, not reported as False."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def ensure_dir(spark: SparkSession, directory: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    fs.mkdirs(hadoop_path)


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """List the entry names in ``directory`` non-recursively; return an empty list if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Cannot move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


@dataclass(frozen=True)
class OwnedPath:
    """A file or directory created by this run. A run may only delete paths that it owns.

    Obtain instances from ``allocate_unique_path`` or ``create_file``.
    """

    spark: SparkSession
    parent: str
    name: str

    @property
    def path(self) -> str:
        return f"{self.parent}/{self.name}"

    def child(self, name: str) -> OwnedPath:
        return OwnedPath(self.spark, self.path, name)

    def move_to(self, path: str) -> OwnedPath:
        move(self.spark, self.path, path)
        return OwnedPath(self.spark, *path.rsplit("/", 1))

    def remove(self) -> None:
        fs, hadoop_path = _get_fs_and_path(self.spark, self.path)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Create the path as a directory and register it for deletion on application exit."""
        fs, hadoop_path = _get_fs_and_path(self.spark, self.path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)


def allocate_unique_path(
    spark: SparkSession, parent: str, prefix: str = ""
) -> OwnedPath:
    """Return a unique path under ``parent`` without creating it."""
    return OwnedPath(spark, parent, f"{prefix}{uuid4().hex}")


def create_file(spark: SparkSession, directory: str, name: str, text: str) -> OwnedPath:
    """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
    temp_file = allocate_unique_path(spark, directory, prefix=".draft-")
    fs, temp_path = _get_fs_and_path(spark, temp_file.path)
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    _, target_path = _get_fs_and_path(spark, f"{directory}/{name}")
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        temp_file.remove()
        raise FileExistsError(f"{directory}/{name}")
    return OwnedPath(spark, directory, name)
