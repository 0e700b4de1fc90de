"""Data lake layers, stored as Parquet tables with one ``date=YYYY-MM-DD`` partition per date."""

import hashlib
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopfloor.functions.clock import calendar_date, timestamp_literal
from shopfloor.functions.days import DayLike, Day, as_day, collect_date_strings
from shopfloor.session import (
    STORED_ROW_BYTES,
    bounded_tasks,
    setting,
    get_max_task_rows,
)
from shopfloor.sources.folder import Folder
from shopfloor.workspace import materialize_with_metric, create_empty_df

LayoutTransform = Callable[[DataFrame], DataFrame]
# Data file names, keyed by partition directory name.
FilesByPartition = Mapping[str, Collection[str]]

_FILE_OPTIONS = {
    "compression": "zstd",
    # Parquet v2 delta-encodes timestamps, and the deltas are small within one machine's readings.
    "parquet.writer.version": "v2",
    # These columns have too many distinct values to benefit from dictionary encoding.
    "parquet.enable.dictionary#time": "false",
    "parquet.enable.dictionary#interval_seconds": "false",
}

# Minimum acceptable file size, as a fraction of the maximum rows per task.
_FAIR_SHARE = 1 / 40


def gather_dates(rows: DataFrame) -> DataFrame:
    """Rebalance rows by date and sort them for writing. Spark splits large dates across several tasks."""
    return _sort_for_write(rows.hint("rebalance", "date"))


def gather_if_scattered(rows: DataFrame) -> DataFrame:
    """Like ``gather_dates``, but skip the shuffle unless the current partitioning would write too many small files.

    The check costs an extra scan of the date column, which is worthwhile for a large extract.
    """
    counts_df = (
        rows.select("date", F.spark_partition_id().alias("task"))
        .groupBy("date", "task")
        .count()
    )
    num_files, num_dates, num_rows = counts_df.agg(
        F.count("*"), F.size(collect_date_strings()), F.sum("count")
    ).first()
    needs_rebalance = num_files > num_dates + (num_rows or 0) / (
        _FAIR_SHARE * get_max_task_rows(rows.sparkSession)
    )
    return gather_dates(rows) if needs_rebalance else _sort_for_write(rows)


def as_partitioned(rows: DataFrame) -> DataFrame:
    """Keep the existing partitioning. Suitable when each Spark partition holds only one or a few dates."""
    return rows


def day_of_folder(name: str) -> Day:
    return as_day(name.removeprefix("date="))


class Layer:
    """A date-partitioned table with a declared schema. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self.schema = StructType.fromDDL(schema)
        self._journal = self.folder / "_updates"

    @classmethod
    def create(cls, spark: SparkSession, path: str, schema: str) -> "Layer":
        """Open the layer at ``path``, creating an empty one if it does not exist."""
        layer = cls(spark, path, schema)
        layer.folder.create()
        return layer

    @property
    def zone(self) -> str:
        """The time zone used to derive partition dates."""
        return self.notes().get("zone", "UTC")

    def choose_zone(self, zone: str) -> None:
        """Set the partition time zone. A non-empty layer rejects a change, which would lead to duplicate rows."""
        if zone != self.zone:
            if self.dates():
                raise ValueError(
                    f"The layer at {self.path} is stored by the dates of {self.zone}, not of {zone}"
                )
            self.note(zone=zone)

    def dated(self, rows: DataFrame) -> DataFrame:
        """Add the ``date`` partition column, derived from ``time`` in the layer's time zone."""
        return rows.withColumn("date", calendar_date("time", self.zone))

    def read(
        self, start: DayLike | None = None, end: DayLike | None = None
    ) -> DataFrame:
        """Read the partitions from ``start`` to ``end``, inclusive. Files in other partitions are not listed.

        An empty layer returns no rows, but a missing directory raises an error, since the path is probably wrong.
        """
        return self._read(
            lambda day: (start is None or as_day(start) <= day)
            and (end is None or day <= as_day(end))
        )

    def read_dates(self, dates: Iterable[DayLike]) -> DataFrame:
        """Read the partitions for the given dates."""
        requested_dates = set(map(as_day, dates))
        return self._read(lambda day: day in requested_dates)

    def read_between(self, after_us: int | None, until_us: int) -> DataFrame:
        """Read rows with ``time`` in ``(after_us, until_us]``. There is no lower bound if ``after_us`` is None."""
        time = F.col("time")
        bounds = [
            (
                F.lit(None).cast("timestamp")
                if after_us is None
                else timestamp_literal(after_us + 1)
            ),
            timestamp_literal(until_us),
        ]
        dates_df = self.spark.sql("VALUES 0").select(
            [calendar_date(ts, self.zone).cast("string") for ts in bounds]
        )
        return self.read(*dates_df.first()).filter(
            time <= bounds[1] if after_us is None else time.between(*bounds)
        )

    def read_newest(self, min_rows: int = 1) -> DataFrame:
        """Read just enough of the latest partitions to reach ``min_rows`` rows, or all if the layer has fewer."""
        for day in reversed(self.dates()[1:]):
            min_rows -= self.read(day, day).limit(min_rows).count()
            if min_rows <= 0:
                return self.read(day)
        return self.read()

    def read_files(self, files: FilesByPartition) -> DataFrame:
        """Read only the given data files."""
        return self._scan(
            self.path,
            [
                f"{partition}/{name}"
                for partition, names in files.items()
                for name in names
            ],
        )

    def dates(self) -> list[Day]:
        """Return the partition dates in ascending order, using directory names only."""
        update = self._unfinished_update()
        return sorted(
            map(
                day_of_folder,
                {
                    *_list_date_partitions(self.folder),
                    *(update["added"] if update else ()),
                },
            )
        )

    def files(
        self, dates: Iterable[DayLike] | None = None
    ) -> dict[str, dict[str, int]]:
        """Return data file sizes keyed by partition and file name, for the given dates (all by default)."""
        self.finish_update()
        return _list_partition_files(self.folder, dates)

    def versions(self) -> dict[str, str]:
        """Return a fingerprint per partition that changes whenever its files do. Spark never reuses file names."""
        listings = {
            partition: " ".join(sorted(files))
            for partition, files in self.files().items()
        }
        return {
            partition: hashlib.sha256(listing.encode()).hexdigest()[:16]
            for partition, listing in listings.items()
        }

    def overwrite_dates(
        self, rows: DataFrame, arrange: LayoutTransform = gather_dates
    ) -> int:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite) and return the row count.

        Rerun this if it is interrupted. Use ``update`` for rows derived from the layer itself.
        """
        self.prepare()
        return self._write(rows, arrange, self.path, "overwrite")

    def append(self, rows: DataFrame, note: dict[str, Any] | None = None) -> int:
        """Append ``rows`` as new files in a single atomic ``update`` and return the row count."""
        return self.update(rows, note, replaced={})

    def put_batch(
        self, batch_id: int, rows: DataFrame, arrange: LayoutTransform = gather_dates
    ) -> int:
        """Write ``rows`` to a ``batch=N`` subpartition of each date, so that replaying a batch is idempotent.

        A layer written this way does not support any other kind of write.
        """
        return self._write(
            rows.withColumn("batch", F.lit(batch_id)),
            arrange,
            self.path,
            "overwrite",
            "batch",
        )

    def update(
        self,
        rows: DataFrame,
        note: dict[str, Any] | None = None,
        verify: Callable[[DataFrame], None] | None = None,
        arrange: LayoutTransform = gather_dates,
        replaced: FilesByPartition | None = None,
    ) -> int:
        """Atomically replace the ``replaced`` files with ``rows`` and merge ``note`` into the layer's metadata.

        By default, all files in the partitions present in ``rows`` are replaced. The new files are written once, to
        a staging directory, and passed to ``verify``, which can reject them by raising. A single journal record then
        commits the update. Until the files are renamed into place, readers read them from staging, and the next
        writer completes an interrupted update. Replaced files are not deleted but archived in ``_replaced`` under
        the update number.
        """
        self._refuse_if_streamed()
        with self._journal.staging() as staging_dir:
            row_count = self._write(rows, arrange, staging_dir.path, "append")
            added = _list_partition_files(staging_dir)
            if verify is not None:
                verify(self._scan(staging_dir.path, list(added)))
            # Must run after the write: the input may read files that a pending update still has in staging.
            self.finish_update()
            if replaced is None:
                replaced = self.files(map(day_of_folder, added))
            self._commit(note or {}, staging_dir.path, added, replaced)
        return row_count

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], predicate: Column | None = None
    ) -> None:
        """Upsert ``rows``, matching on date and ``keys``, in a single atomic ``update``.

        Only files containing a match are rewritten. Their unmatched rows are written separately from the new rows,
        which are the most likely to change again. ``predicate`` enables file skipping and must hold for all ``rows``.
        """
        rows, dates = materialize_with_metric(
            gather_dates(rows), collect_date_strings()
        )
        if not dates:
            return
        self.prepare()
        join_keys, files_to_rewrite = ["date", *keys], {}
        if partitions := list(self.files(dates)):
            target_df = self._scan(self.path, partitions, "_metadata.file_name")
            matched_df = target_df.filter(
                F.lit(True) if predicate is None else predicate
            ).join(rows, join_keys, "left_semi")
            matched_files_df = matched_df.groupBy(F.col("date").cast("string")).agg(
                F.collect_set("file_name")
            )
            files_to_rewrite = {
                f"date={day}": names for day, names in matched_files_df.collect()
            }
        unmatched_df = self.read_files(files_to_rewrite).join(
            rows, join_keys, "left_anti"
        )
        self.update(
            gather_dates(unmatched_df).unionByName(rows),
            arrange=as_partitioned,
            replaced=files_to_rewrite,
        )

    def notes(self) -> dict[str, Any]:
        """Return the committed metadata, such as a high-water mark. It is always consistent with ``read``."""
        update = self._last_update()
        return update["notes"] if update else {}

    def note(self, **facts: Any) -> None:
        """Merge ``facts`` into the layer's metadata without changing any data."""
        self.finish_update()
        self._commit(facts, self._journal.path, {}, {})

    def finish_update(self) -> None:
        """Publish the pending update left by an interrupted writer, if there is one."""
        if (update := self._unfinished_update()) is not None:
            self._publish(update)

    def prepare(self) -> None:
        """Check that the layer is writable and publish any pending update, before a write that depends on its files."""
        self._refuse_if_streamed()
        self.finish_update()

    def _refuse_if_streamed(self) -> None:
        """Raise if a stream writes this layer, since a file-level write would make it unreadable."""
        entries = [
            name
            for partition in _list_date_partitions(self.folder)[:1]
            for name in (self.folder / partition).names()
        ]
        if (self.folder / "_spark_metadata").exists() or any(
            name.startswith("batch=") for name in entries
        ):
            raise ValueError(
                f"The layer at {self.path} is written batch by batch, and takes no other writes"
            )

    def _read(self, date_filter: Callable[[Day], bool]) -> DataFrame:
        if not self.folder.exists():
            raise FileNotFoundError(f"There is no layer at {self.path}")
        if (update := self._unfinished_update()) is not None:
            return self._read_during(update, list(filter(date_filter, self.dates())))
        all_partitions = _list_date_partitions(self.folder)
        partitions = [
            name for name in all_partitions if date_filter(day_of_folder(name))
        ]
        # Spark only uses a streaming sink's metadata log when reading from the table root.
        return self._scan(
            self.path, [""] if partitions == all_partitions else partitions
        )

    def _read_during(self, update: dict[str, Any], dates: list[Day]) -> DataFrame:
        existing = _list_partition_files(self.folder, dates)
        active = {
            partition: files.keys() - update["replaced"].get(partition, ())
            for partition, files in existing.items()
        }
        staged = _list_partition_files(Folder(self.spark, update["staged_at"]), dates)
        return self.read_files(active).union(
            self._scan(update["staged_at"], list(staged))
        )

    def _scan(self, root: str, subpaths: list[str], *extra_columns: str) -> DataFrame:
        if not subpaths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", root)
        return reader.parquet(*[f"{root}/{subpath}" for subpath in subpaths]).select(
            *self.schema.names, *extra_columns
        )

    def _write(
        self,
        rows: DataFrame,
        arrange: LayoutTransform,
        root: str,
        mode: str,
        *subpartition_cols: str,
    ) -> int:
        spark = rows.sparkSession
        observation = Observation()
        with (
            bounded_tasks(spark),
            setting(spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"),
            # Concurrent writers keep one file open per date, so a task that only copies rows can skip the sort.
            setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "16"),
        ):
            observed_df = (
                arrange(rows)
                .select(*self.schema.names, *subpartition_cols)
                .observe(observation, F.count("*").alias("rows"))
            )
            writer = observed_df.write.mode(mode).options(
                partitionOverwriteMode="dynamic", **_FILE_OPTIONS
            )
            writer = writer.option(
                "parquet.block.size", get_max_task_rows(spark) * STORED_ROW_BYTES
            )
            writer.partitionBy("date", *subpartition_cols).parquet(root)
        return observation.get["rows"]

    def _commit(
        self,
        note: dict[str, Any],
        staging_path: str,
        added: FilesByPartition,
        replaced: FilesByPartition,
    ) -> None:
        previous = self._last_update() or {"number": 0, "notes": {}}
        update = {
            "number": previous["number"] + 1,
            "notes": previous["notes"] | note,
            "staged_at": staging_path,
            "added": {partition: list(names) for partition, names in added.items()},
            "replaced": {
                partition: list(names) for partition, names in replaced.items()
            },
        }
        self._journal.write_record(_update_record_name(update["number"]), update)
        self._publish(update)

    def _publish(self, update: dict[str, Any]) -> None:
        for partition, names in update["replaced"].items():
            (self.folder / partition).move_files(
                names, self.folder / f"_replaced/{update['number']}/{partition}"
            )
        for partition, names in update["added"].items():
            Folder(self.spark, f"{update['staged_at']}/{partition}").move_files(
                names, self.folder / partition
            )
        self._journal.write_record("published.json", {"number": update["number"]})

    def _last_update(self) -> dict[str, Any] | None:
        records = [
            self._journal.read_record(_update_record_name(number)) for number in (0, 1)
        ]
        return max(
            filter(None, records), key=lambda update: update["number"], default=None
        )

    def _unfinished_update(self) -> dict[str, Any] | None:
        update = self._last_update()
        if update is None or self._journal.read_record("published.json") == {
            "number": update["number"]
        }:
            return None
        return update


def find_changed_dates(
    previous: Mapping[str, str], current: Mapping[str, str]
) -> set[Day]:
    """Return the dates that were added, rewritten or emptied between two ``Layer.versions`` results."""
    return {
        day_of_folder(partition) for partition, _ in previous.items() ^ current.items()
    }


def _sort_for_write(rows: DataFrame) -> DataFrame:
    """Sort within partitions to cluster rows by machine, which improves compression in files and later shuffles."""
    return rows.sortWithinPartitions(
        [name for name in ("date", "tag", "time") if name in rows.columns]
    )


def _list_date_partitions(root: Folder) -> list[str]:
    return sorted(
        (name for name in root.names() if name.startswith("date=")), key=day_of_folder
    )


def _list_partition_files(
    root: Folder, dates: Iterable[DayLike] | None = None
) -> dict[str, dict[str, int]]:
    requested_dates = None if dates is None else set(map(as_day, dates))
    partitions = [
        name
        for name in _list_date_partitions(root)
        if requested_dates is None or day_of_folder(name) in requested_dates
    ]
    return {name: (root / name).data_files() for name in partitions}


def _update_record_name(number: int) -> str:
    """Alternate between two file names, so that a partial write never corrupts the previous update's record."""
    return f"update-{number % 2}.json"
