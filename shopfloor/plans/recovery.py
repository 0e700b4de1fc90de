"""Ingest readings from the collectors' spool files into bronze."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.clock import minute_bucket, micros_to_seconds
from shopfloor.functions.days import collect_date_strings, get_distinct_dates
from shopfloor.model import DEFAULT_THRESHOLDS, READING_COLUMNS, Thresholds
from shopfloor.operators.episodes import find_gaps
from shopfloor.operators.registry import look_up
from shopfloor.operators.sieve import Sieve
from shopfloor.operators.timeline import interval_length_us
from shopfloor.session import bounded_tasks
from shopfloor.sources.folder import Folder
from shopfloor.sources.layer import Layer
from shopfloor.sources.spool import OK
from shopfloor.workspace import materialize, materialize_with_metric

log = logging.getLogger(__name__)


def ingest_spool(
    parsed_df: DataFrame, bronze: Layer, quarantine_path: str
) -> dict[str, int]:
    """Append the valid lines from ``parse_spool`` to bronze, quarantine the rest, and return counts by outcome.

    Duplicate lines are preserved, but copies that are already stored are not appended again. Ingestion is therefore
    idempotent: the same files can be ingested again, including after an interrupted run or after they have grown.
    """
    is_ok = F.col("outcome") == OK
    bronze.folder.create()
    readings = bronze.dated(parsed_df.filter(is_ok).select(*READING_COLUMNS))
    bronze.append(readings.exceptAll(bronze.read_dates(get_distinct_dates(readings))))
    _write_quarantine(
        parsed_df.filter(~is_ok).select("spool_id", "file_name", "raw_text", "outcome"),
        quarantine_path,
    )
    outcome_counts = dict(parsed_df.groupBy("outcome").count().collect())
    log.info("spool lines by outcome: %s", outcome_counts)
    return outcome_counts


def backfill(
    parsed_df: DataFrame, bronze: Layer, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Deduplicate valid spool lines by tag and time, keeping the last line, and insert those missing from bronze.

    Returns one row per tag with a valid line: its ``inserted_rows`` and its gap seconds before and after the backfill.
    """
    recovered = parsed_df.filter(F.col("outcome") == OK).groupBy("time", "tag")
    recovered = recovered.agg(
        *[F.max_by(name, "spool_id").alias(name) for name in ("value", "unit")]
    )
    recovered, dates = materialize_with_metric(
        bronze.dated(recovered), collect_date_strings()
    )
    candidates_df = Sieve(recovered, "tag", minute_bucket("time")).caught(
        bronze.read_dates(dates)
    )
    # Bronze may hold any number of rows per timestamp, so deduplicate its join keys before the anti join.
    join_keys = ["time", "tag"]
    existing_keys_df = (
        look_up(candidates_df, recovered, join_keys, "left_semi")
        .select(join_keys)
        .distinct()
    )
    missing_df = materialize(recovered.join(existing_keys_df, join_keys, "left_anti"))
    tags_df = materialize(recovered.select("tag").distinct())

    def compute_gap_seconds(output_col: str) -> DataFrame:
        stored_df = Sieve(tags_df, "tag").caught(bronze.read())
        with bounded_tasks(bronze.spark):
            return materialize(
                find_gaps(stored_df, thresholds)
                .groupBy("tag")
                .agg(micros_to_seconds(F.sum(interval_length_us())).alias(output_col))
            )

    gaps_before_df = compute_gap_seconds("gap_seconds_before")
    log.info("backfilled %d readings", bronze.append(missing_df))
    inserted_counts_df = missing_df.groupBy("tag").agg(
        F.count("*").alias("inserted_rows")
    )
    gaps_after_df = compute_gap_seconds("gap_seconds_after")
    return (
        tags_df.join(inserted_counts_df, "tag", "left")
        .join(gaps_before_df, "tag", "left")
        .join(gaps_after_df, "tag", "left")
        .fillna(0)
    )


def _write_quarantine(rejected_df: DataFrame, path: str) -> None:
    """Append rejected lines to the quarantine, skipping copies that are already stored.

    Lines are matched on file name and text, because adding new files shifts their ``spool_id``.
    """
    Folder(rejected_df.sparkSession, path).create()
    join_keys = ["file_name", "raw_text"]
    stored_counts_df = (
        rejected_df.sparkSession.read.schema(rejected_df.schema)
        .parquet(path)
        .groupBy(join_keys)
        .count()
    )
    numbered_df = rejected_df.withColumn(
        "copy", F.row_number().over(Window.partitionBy(join_keys).orderBy("spool_id"))
    )
    new_df = look_up(numbered_df, stored_counts_df, join_keys, "left").filter(
        "count IS NULL OR copy > count"
    )
    new_df.select(rejected_df.columns).write.mode("append").parquet(path)
