"""Path utilities for the cluster's file system: HDFS, an object store or a local disk."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from typing import Self

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


class SharedPath:
    """A Hadoop path wrapper for file operations other than reading and writing DataFrames."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location.rstrip("/") or location
        context = spark.sparkContext
        self._path = getattr(context._jvm, "org.apache.hadoop.fs.Path")(location)
        self._files = self._path.getFileSystem(context._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.location}/{name}")

    def __str__(self) -> str:
        return self.location

    @property
    def is_on_local_disk(self) -> bool:
        return self._files.getUri().getScheme() == "file"

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def has_match(self, pattern: str) -> bool:
        """Return whether any path under this folder matches the glob `pattern`."""
        return bool(self._matches(pattern))

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the folder is missing."""
        return sorted(self.names_from_last())

    def names_from_last(self) -> Iterator[str]:
        """Iterate over non-hidden names in reverse order, fetching each lazily from the JVM."""
        statuses = self._matches("[^_.]*")
        return (
            statuses[index].getPath().getName()
            for index in reversed(range(len(statuses)))
        )

    def first_files(self, at_most: int) -> list[tuple[str, int]]:
        """Recursively list data files as (name, size) pairs, stopping after `at_most` files."""
        data_files: list[tuple[str, int]] = []
        listing = self._files.listFiles(self._path, True)
        while len(data_files) < at_most and listing.hasNext():
            status = listing.next()
            name = status.getPath().getName()
            if not name.startswith(_HIDDEN_PREFIXES):
                data_files.append((name, status.getLen()))
        return data_files

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def new_entry(self, prefix: str = "") -> OwnedPath:
        """Return a new, unique child path."""
        return OwnedPath(self.spark, f"{self.location}/{prefix}{uuid.uuid4().hex}")

    def _matches(self, pattern: str) -> Sequence:
        """Return the file statuses matching a glob under this folder, sorted by name."""
        glob = SharedPath(self.spark, f"{escape_glob(self.location)}/{pattern}")
        return self._files.globStatus(glob._path) or ()


class OwnedPath(SharedPath):
    """A path allocated by this run with `new_entry`, or a descendant of one.

    Only owned paths can be moved or deleted, which protects paths from arguments or configuration.
    """

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: SharedPath) -> OwnedPath:
        """Rename this file or folder, failing if `target` already exists."""
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")
        return OwnedPath(self.spark, target.location)

    def discard(self) -> None:
        self._files.delete(self._path, True)

    def discard_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)
