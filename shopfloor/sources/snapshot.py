"""Small tables that are replaced together atomically, such as dashboard panels or streaming totals."""

from collections.abc import Callable, Mapping
from functools import partial
from inspect import isfunction
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shopfloor.sources.folder import Folder
from shopfloor.workspace import create_empty_df

# Builds a table from those already written in the same version. Its argument reads such a table by name.
DerivedTableBuilder = Callable[[Callable[[str], DataFrame]], DataFrame]


class Snapshot:
    """A set of named Parquet tables and their metadata, updated atomically.

    Versions alternate between two subdirectories (double buffering). A new version is written alongside the current
    one, so it can be derived from it, and is committed only once its record is fully written. A DataFrame from
    ``read`` therefore stays valid through the next ``replace``, but not the one after.
    """

    def __init__(self, spark: SparkSession, path: str, schemas: Mapping[str, str]):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schemas = schemas

    def notes(self) -> dict[str, Any]:
        """Return the current version's metadata, or an empty dict before the first commit."""
        current = self._current()
        return current["notes"] if current else {}

    def read(self, name: str) -> DataFrame:
        """Read a table from the current version, or return an empty DataFrame before the first commit."""
        current = self._current()
        if current is None:
            return create_empty_df(self.spark, self.schemas[name])
        return self._read(current["version"], name)

    def replace(
        self, tables: Mapping[str, DataFrame | DerivedTableBuilder], **notes: Any
    ) -> None:
        """Write ``tables`` in order and commit them as the new version, with ``notes`` as its metadata."""
        if tables.keys() != self.schemas.keys():
            raise ValueError(
                f"A version needs the tables {sorted(self.schemas)}, not {sorted(tables)}"
            )
        current = self._current()
        version = current["version"] + 1 if current else 0
        for name, table in tables.items():
            df = table(partial(self._read, version)) if isfunction(table) else table
            df.write.mode("overwrite").parquet(
                f"{self.folder.path}/{_slot_name(version)}/{name}"
            )
        self.folder.write_record(
            f"{_slot_name(version)}.json", {"version": version, "notes": notes}
        )

    def _read(self, version: int, name: str) -> DataFrame:
        return self.spark.read.schema(self.schemas[name]).parquet(
            f"{self.folder.path}/{_slot_name(version)}/{name}"
        )

    def _current(self) -> dict[str, Any] | None:
        records = [
            self.folder.read_record(f"{_slot_name(version)}.json") for version in (0, 1)
        ]
        return max(
            filter(None, records), key=lambda record: record["version"], default=None
        )


def _slot_name(version: int) -> str:
    return f"slot-{version % 2}"
