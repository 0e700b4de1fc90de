"""Run the availability job on a table from an external system."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from shopfloor.model import READING_COLUMNS, Thresholds
from shopfloor.operators.availability import availability
from shopfloor.operators.readings import classify_status, normalize_readings

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ColumnMapping:
    """Maps a source table to the reading schema, with one expression per reading column."""

    time: Column
    tag: Column
    value: Column
    unit: Column


@dataclass(frozen=True)
class MappedAvailabilityResult:
    """The availability per tag and the number of rejected input rows."""

    availability: DataFrame
    rejected_rows: int


def compute_mapped_availability(
    df: DataFrame, mapping: ColumnMapping, thresholds: Thresholds
) -> MappedAvailabilityResult:
    """Map ``df`` to the reading schema and compute availability.

    Rows with a null time or tag are rejected. A null value is classified as stopped.
    """
    is_valid = mapping.time.isNotNull() & mapping.tag.isNotNull()
    mapped_df = df.filter(is_valid).select(
        *[getattr(mapping, name).alias(name) for name in READING_COLUMNS]
    )
    rejected_count = df.filter(~is_valid).count()
    log.info("rejected %d rows without a time or a tag", rejected_count)
    classified_df = classify_status(normalize_readings(mapped_df), thresholds)
    return MappedAvailabilityResult(
        availability(classified_df, thresholds.gap_seconds), rejected_count
    )
