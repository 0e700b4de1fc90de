"""Directory listings and small JSON metadata records on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from copy import copy
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or the local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        child = copy(self)
        child.path, child._location = f"{self.path}/{name}", self._location.suffix(
            f"/{name}"
        )
        return child

    def address(self) -> str:
        """Return the fully qualified URI (scheme and absolute path), which is the same on every host."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted file and subdirectory names, or an empty list if the directory does not exist."""
        return sorted(entry.getPath().getName() for entry in self._entries())

    def data_files(self) -> dict[str, int]:
        """Map each file name to its size in bytes, excluding files that Spark treats as hidden."""
        sizes = {entry.getPath().getName(): entry.getLen() for entry in self._entries()}
        return {
            name: size
            for name, size in sizes.items()
            if not name.startswith(("_", "."))
        }

    def move_files(self, names: Collection[str], target: "Folder") -> None:
        """Move the named files to ``target``, skipping any that are no longer present.

        Uses a single directory rename if all data files are being moved and ``target`` does not exist.
        """
        existing_names = self.data_files().keys()
        if existing_names and existing_names <= set(names) and not target.exists():
            self._rename(target)
        else:
            for name in existing_names & set(names):
                (self / name)._rename(target / name)

    def write_record(self, name: str, record: dict[str, Any]) -> None:
        """Write a small record as a single line of JSON."""
        stream = self._files.create(self._location.suffix(f"/{name}"), True)
        try:
            stream.write(f"{json.dumps(record)}\n".encode())
        finally:
            stream.close()

    def read_record(self, name: str) -> dict[str, Any] | None:
        """Read a JSON record, or return None if it is missing or partially written (no trailing newline)."""
        record_path = self._location.suffix(f"/{name}")
        if not self._files.exists(record_path):
            return None
        stream = self._files.open(record_path)
        try:
            text = bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
        return json.loads(text) if text.endswith("\n") else None

    @contextmanager
    def staging(self) -> Iterator["Folder"]:
        """Yield a new staging subdirectory and delete it on success. On failure it is kept for recovery."""
        staging_dir = self / uuid.uuid4().hex
        staging_dir.create()
        yield staging_dir
        self._files.delete(staging_dir._location, True)

    def _rename(self, target: "Folder") -> None:
        self._files.mkdirs(target._location.getParent())
        if not self._files.rename(self._location, target._location):
            raise OSError(f"Cannot move {self.path} to {target.path}")

    def _entries(self) -> list[Any]:
        return list(self._files.listStatus(self._location)) if self.exists() else []
