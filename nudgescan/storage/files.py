"""File utilities for any Hadoop-compatible file system that Spark can write to."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Append path segments to a directory path or URI."""
    return "/".join([folder.rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def list_data_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names in a directory, excluding hidden entries that Spark's readers skip."""
    return [
        name for name in list_names(spark, folder) if not name.startswith(("_", "."))
    ]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the recursive size of a directory."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


class OwnedFolder:
    """A uniquely named directory owned by this run, and therefore safe to move or delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._spark = spark
        self.path = join_path(parent, f"{prefix}-{uuid.uuid4().hex}")

    def move_to(self, destination: str) -> None:
        """Rename the directory, raising ``FileExistsError`` if the destination already exists."""
        _rename(self._spark, self.path, destination)
        self.path = destination

    def move_files_to(self, destination: str) -> None:
        """Move the data files to another directory one at a time. Spark gives them unique names."""
        for name in list_data_names(self._spark, self.path):
            _rename(
                self._spark, join_path(self.path, name), join_path(destination, name)
            )

    def rename_inside(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory. Both paths are relative to this directory."""
        _rename(self._spark, join_path(self.path, name), join_path(self.path, new_name))

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        file_system, hadoop_path = _resolve(self._spark, self.path)
        file_system.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        file_system, hadoop_path = _resolve(self._spark, self.path)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)


@contextmanager
def publishing(spark: SparkSession, parent: str, name: str) -> Iterator[OwnedFolder]:
    """Publish ``parent/name`` atomically.

    Yields a hidden staging directory that Spark's readers skip, then commits it with one rename.
    """
    staging = OwnedFolder(spark, parent, "_staging")
    try:
        yield staging
        staging.move_to(join_path(parent, name))
    except Exception:
        staging.remove()
        raise


def _rename(spark: SparkSession, path: str, destination: str) -> None:
    file_system, source = _resolve(spark, path)
    _, target = _resolve(spark, destination)
    if file_system.exists(target):
        raise FileExistsError(
            f"{destination} exists; is another job writing this table?"
        )
    if not file_system.rename(source, target):
        raise OSError(f"could not rename {path} to {destination}")


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
