"""Machine states, classification thresholds, and the bronze, silver and gold schemas."""

import math
from dataclasses import dataclass

RUNNING = "running"
STOPPED = "stopped"
NO_DATA = "no_data"
GAP = "gap"

# Every interval between consecutive readings of a machine is assigned one of these states.
STATES = (RUNNING, STOPPED, GAP)

READING_COLUMNS = ("time", "tag", "value", "unit")

READING_SCHEMA = "time TIMESTAMP, tag STRING, value DOUBLE, unit STRING"
BRONZE_SCHEMA = f"{READING_SCHEMA}, date DATE"
SILVER_SCHEMA = f"{READING_SCHEMA}, interval_seconds DOUBLE, is_gap BOOLEAN, status STRING, date DATE"
GOLD_SCHEMA = (
    "tag STRING, running_seconds DOUBLE, stopped_seconds DOUBLE, gap_seconds DOUBLE, "
    "availability_percent DOUBLE"
)


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for classifying machine state and detecting collection gaps.

    A machine is running when its value exceeds ``running_above_value``, and an interval longer than ``gap_seconds``
    is a gap. Both comparisons are strict. The defaults suit a motor temperature in Celsius sampled every few seconds.
    """

    running_above_value: float = 40.0
    gap_seconds: float = 30.0

    def __post_init__(self) -> None:
        if not math.isfinite(self.running_above_value):
            raise ValueError(
                f"running_above_value must be finite, not {self.running_above_value}"
            )
        if not 0 < self.gap_seconds < math.inf:
            raise ValueError(
                f"gap_seconds must be positive and finite, not {self.gap_seconds}"
            )

    @property
    def gap_us(self) -> int:
        """The gap threshold in microseconds."""
        return round(self.gap_seconds * 1_000_000)


DEFAULT_THRESHOLDS = Thresholds()
