"""Helpers for building test inputs and inspecting results."""

import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from shopfloor.model import READING_SCHEMA
from shopfloor.sources.tables import TABLE_SCHEMAS, table_path

NOON = datetime(2026, 6, 8, 12, tzinfo=UTC)
HOUR = 3600
DAY = 24 * HOUR

_ARROW_TYPES = {
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "STRING": pa.string(),
    "DECIMAL(18,6)": pa.decimal128(18, 6),
    "DOUBLE": pa.float64(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "BOOLEAN": pa.bool_(),
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``NOON``."""
    return NOON + timedelta(seconds=seconds)


def make_readings(
    *points: tuple[float, float | None], tag: str = "M1", unit: str = "C"
) -> list[tuple]:
    """Build reading rows from (seconds after ``NOON``, value) pairs."""
    return [(at(seconds), tag, value, unit) for seconds, value in points]


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, schema.split(", "))
    ]
    columns = list(zip(*rows)) or [[] for _ in fields]
    arrays = [
        pa.array(
            (
                [v if v is None else Decimal(str(v)) for v in values]
                if pa.types.is_decimal(dtype)
                else values
            ),
            dtype,
        )
        for (_, dtype), values in zip(fields, columns, strict=True)
    ]
    return pa.table(arrays, schema=pa.schema(fields))


def readings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(READING_SCHEMA, rows))


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(TABLE_SCHEMAS[name], rows))


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all plant tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            table_path(str(folder), name),
        )
    return str(folder)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in result order, with timestamps that are independent of the host's time zone."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(
        collect_rows(df, *columns),
        key=lambda row: [(value is not None, value) for value in row],
    )


def data_files(path: str | Path) -> dict[str, set[str]]:
    """Return the Parquet file names in each date partition. Spark never reuses file names across writes."""
    return {
        day.name[5:]: {file.name for file in day.rglob("*.parquet")}
        for day in Path(path).glob("date=*")
    }


class Stop(Exception):
    """Raised to simulate a job's process being killed."""


@contextmanager
def stopping_at(owner: object, method: str) -> Iterator[None]:
    """Simulate a crash at the first call to ``method`` inside the block."""
    with mock.patch.object(owner, method, side_effect=Stop("killed")):
        with pytest.raises((Stop, StreamingQueryException), match="killed"):
            yield


def corrupt_date_partitions(path: str | Path, *dates: str) -> None:
    """Corrupt the Parquet files in the given date partitions, so that any job that reads them fails."""
    for day in dates:
        for file in Path(path, f"date={day}").rglob("*.parquet"):
            file.write_bytes(b"damaged on purpose for this test")


@contextmanager
def counting_records(spark: SparkSession) -> Iterator[Counter]:
    """Count the records ``read`` from files, ``written`` to files and ``shuffled`` by Spark jobs inside the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    counts = Counter()
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        stage
        for job in tracker.getJobIdsForGroup(group_id)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        # Spark evicts skipped stages from the status store early.
        if tracker.getStageInfo(stage_id) is not None:
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            counts.update(read=stage.inputRecords(), written=stage.outputRecords())
            counts.update(shuffled=stage.shuffleWriteRecords())
