"""File system helpers for table storage on any Hadoop-compatible file system."""

import re
from collections.abc import Callable
from itertools import accumulate
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def has_min_input_bytes(df: DataFrame, min_bytes: int) -> bool:
    """Return whether the DataFrame's input files total at least ``min_bytes``."""
    file_sizes = (
        Folder(df.sparkSession, unquote(file)).size() for file in df.inputFiles()
    )
    return any(
        running_total >= min_bytes
        for running_total in accumulate(file_sizes, initial=0)
    )


class Folder:
    """A folder on a Hadoop-compatible file system. Existing contents are never modified."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def full_path(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._hadoop_path(self.path)).toString()

    def has(self, name: str) -> bool:
        """Return whether this folder contains a file or subfolder with the given name."""
        return self._system.exists(self._at(name))

    def is_file(self) -> bool:
        """Return whether the path points to a file rather than a folder."""
        return self._system.isFile(self._hadoop_path(self.path))

    def size(self) -> int:
        """Return the size in bytes of the folder and its subfolders, or of the file if the path points to one."""
        return self._system.getContentSummary(self._hadoop_path(self.path)).getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        statuses = (
            self._system.globStatus(
                self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def touch(self, name: str) -> None:
        """Create an empty file."""
        self._system.create(self._at(name), False).close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = self._at(f"{name}.{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._at(name)):
            raise OSError(f"could not create {self.path}/{name}")

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def new_temporary_folder(self, prefix: str) -> tuple[str, Callable[[], object]]:
        """Create a unique subfolder, deleted when Spark exits. Return its path and a callback to delete it earlier."""
        name = f"{prefix}-{uuid4().hex}"
        self._system.mkdirs(self._at(name))
        self._system.deleteOnExit(self._at(name))
        return f"{self.path}/{name}", lambda: self._system.delete(self._at(name), True)
