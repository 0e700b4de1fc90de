"""Machine availability analytics for industrial sensor readings, on Apache Spark."""

from shopfloor.model import Thresholds

__all__ = ["Thresholds"]
