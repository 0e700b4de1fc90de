"""The rules that turn readings into states, and time in those states into availability."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopfloor.functions.clock import micros_to_seconds
from shopfloor.model import GAP, NO_DATA, RUNNING, STATES, STOPPED, Thresholds


def status_of(value: Column, running_above: Column | float) -> Column:
    """Running strictly above the threshold, else stopped. Null is stopped; NaN sorts highest and runs."""
    return F.when(value > running_above, RUNNING).otherwise(STOPPED)


def is_gap(interval_seconds: Column, gap_seconds: Column | float) -> Column:
    """Whether a silence is strictly longer than the threshold. An unknown interval is no gap."""
    return F.coalesce(interval_seconds > gap_seconds, F.lit(False))


def classify_span_state(
    value: Column, length_us: Column, thresholds: Thresholds
) -> Column:
    """The state of the time after a reading: wholly a gap if too long, else the reading's status."""
    status = status_of(value, thresholds.running_above_value)
    return F.when(length_us > thresholds.gap_us, GAP).otherwise(status)


def classify_live_status(
    value: Column, age_us: Column, thresholds: Thresholds
) -> Column:
    """A reading's status, or no_data if there is no reading or it is too old to describe the present."""
    status = status_of(value, thresholds.running_above_value)
    return F.when(age_us <= thresholds.gap_us, status).otherwise(NO_DATA)


def running_fraction(running: Column, stopped: Column) -> Column:
    """Running time as a fraction of observed time; 0 if nothing was observed."""
    return F.when(running + stopped > 0, running / (running + stopped)).otherwise(0.0)


def availability_percent(running: Column, stopped: Column) -> Column:
    """Running time as a percentage of observed time. Gap time is unknown, so it counts on neither side."""
    return running_fraction(running, stopped) * 100


def sum_if(condition: Column, amount: Column) -> Column:
    """Aggregate: the sum of ``amount`` over the rows that meet ``condition``; 0 if none does."""
    return F.sum(F.when(condition, amount).otherwise(0))


def sum_as_decimal(micros: str) -> Column:
    """Aggregate: a sum of microseconds over any number of machines, which would soon overflow a bigint."""
    return F.sum(F.col(micros).cast("decimal(19,0)"))


def sum_state_durations(length_us: Column) -> list[Column]:
    """Aggregates running_us, stopped_us and gap_us over rows that have a ``state`` column."""
    return [
        sum_if(F.col("state") == state, length_us).alias(f"{state}_us")
        for state in STATES
    ]


def availability_columns() -> list[Column]:
    """The published figures, from the columns running_us, stopped_us and gap_us."""
    percent = availability_percent(
        micros_to_seconds("running_us"), micros_to_seconds("stopped_us")
    )
    in_seconds = [
        micros_to_seconds(f"{state}_us").alias(f"{state}_seconds") for state in STATES
    ]
    return [*in_seconds, percent.alias("availability_percent")]
