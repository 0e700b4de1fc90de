"""Schemas, readers and validation for the plant's tables, exported as ``NAME.parquet`` in one directory."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SOURCE_SCHEMA = "time TIMESTAMP, tag STRING, value DECIMAL(18,6), unit STRING"

TABLE_SCHEMAS = {
    "sensor_readings": SOURCE_SCHEMA,
    "reading_arrivals": f"arrival_id BIGINT, batch_no INT, received_at TIMESTAMP, {SOURCE_SCHEMA}",
    "spool_lines": "spool_id BIGINT, file_name STRING, raw_text STRING",
    "machines": "tag STRING, line_id BIGINT, site_id BIGINT, kind STRING, upstream_tag STRING, remark STRING",
    "threshold_changes": (
        "change_id BIGINT, tag STRING, effective_from TIMESTAMP, running_above_value DECIMAL(18,6), "
        "gap_seconds DECIMAL(18,6)"
    ),
    "work_orders": (
        "order_id BIGINT, tag STRING, product_code STRING, started_at TIMESTAMP, ended_at TIMESTAMP, "
        "ideal_cycle_seconds DECIMAL(18,6)"
    ),
    "production_reports": (
        "report_id BIGINT, order_id BIGINT, reported_at TIMESTAMP, good_qty INT, scrap_qty INT"
    ),
    "downtime_notes": (
        "note_id BIGINT, tag STRING, started_at TIMESTAMP, ended_at TIMESTAMP, reason STRING, "
        "is_planned BOOLEAN, remark STRING"
    ),
    "sites": "site_id BIGINT, site_name STRING, time_zone STRING",
    "shift_calendar": (
        "shift_id BIGINT, site_id BIGINT, shift_name STRING, starts_at TIMESTAMP, ends_at TIMESTAMP"
    ),
    # This table's timestamps have no time zone. Declaring them as TIMESTAMP reads them as UTC in any session.
    "events": "event_id BIGINT, ts TIMESTAMP, user_id BIGINT, event_type STRING, value DOUBLE, props STRING",
}


class SourceError(Exception):
    """Raised when a source is misconfigured, is unreachable, or does not match its declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a plant table using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_source_files(spark: SparkSession, path: str) -> DataFrame:
    """Load readings from Parquet, validating the schema first so that a missing column is not read as nulls."""
    try:
        source_df = spark.read.parquet(path)
    except AnalysisException as error:
        raise SourceError(f"There are no readable Parquet files at {path}") from error
    validate_schema(source_df, SOURCE_SCHEMA)
    return spark.read.schema(SOURCE_SCHEMA).parquet(path)


def validate_schema(df: DataFrame, expected_schema: str) -> None:
    """Raise a SourceError listing every expected column that is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    errors = []
    for field in StructType.fromDDL(expected_schema):
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SourceError(f"The source does not match its schema: {'; '.join(errors)}")


def validate_not_null(df: DataFrame, required_cols: Sequence[str]) -> None:
    """Raise a SourceError listing every required column that contains nulls."""
    # Filter first so that Parquet statistics can be used to skip row groups without nulls.
    invalid_df = df.filter(" OR ".join(f"`{name}` IS NULL" for name in required_cols))
    null_counts = invalid_df.agg(
        *[F.count_if(F.col(name).isNull()).alias(name) for name in required_cols]
    ).first()
    errors = [
        f"{name} ({count} rows)"
        for name, count in null_counts.asDict().items()
        if count
    ]
    if errors:
        raise SourceError(
            f"The source holds nulls in required columns: {', '.join(errors)}"
        )
