"""Helpers for converting dates between Spark and Python.

An unset clock can timestamp a reading in year 0 or 10000, outside the range of ``datetime.date``. Dates are therefore
collected as strings and stored as ``np.datetime64`` days, which compare equal to Python dates within that range.
"""

from collections.abc import Iterable
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Day = np.datetime64
DayLike = Day | date | str


def as_day(day: DayLike) -> Day:
    return np.datetime64(day, "D")


def epoch_day(day: DayLike) -> int:
    """Return the number of days since 1970-01-01, matching Spark's ``unix_date``."""
    return int(as_day(day).astype(np.int64))


def collect_date_strings(date_col: Column | None = None) -> Column:
    """Aggregate the distinct dates into a string array. Its size is bounded by the date range, not the row count."""
    return F.collect_set(F.col("date") if date_col is None else date_col).cast(
        "array<string>"
    )


def get_distinct_dates(df: DataFrame) -> list[Day]:
    """Return the distinct values of ``date`` in ascending order."""
    return sorted(map(as_day, df.agg(collect_date_strings()).first()[0]))


def is_in_dates(days: Iterable[DayLike], date_col: Column | str = "date") -> Column:
    """Check whether ``date_col`` is one of ``days``."""
    return F.unix_date(date_col).isin(list(map(epoch_day, days)))
