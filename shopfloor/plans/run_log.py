"""Persistent log of a run's stages, used to resume the run from where an earlier attempt stopped."""

import logging
import time
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shopfloor.sources.folder import Folder

DONE = "done"
FAILED = "failed"
SKIPPED = "skipped"

RUN_LOG_SCHEMA = (
    "attempt INT, stage STRING, outcome STRING, row_count BIGINT, ended_at TIMESTAMP, seconds DOUBLE, "
    "error STRING"
)

log = logging.getLogger(__name__)


class RunLog:
    """Track one attempt of the run logged at ``path``. Each new run requires a new path."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)
        history = list(filter(None, map(self.folder.read_record, self.folder.names())))
        self.attempt = max((entry["attempt"] for entry in history), default=0) + 1
        self.finished = {
            entry["stage"]: entry["row_count"]
            for entry in history
            if entry["outcome"] == DONE
        }

    def run(self, stage: str, stage_fn: Callable[[], int]) -> int:
        """Run ``stage_fn`` unless an earlier attempt completed the stage, and return the stage's row count.

        Completion is determined only by the log record, which is written after the data, never by output files.
        """
        start_time = time.monotonic()
        if stage in self.finished:
            self._record(stage, SKIPPED, start_time)
            return self.finished[stage]
        try:
            row_count = stage_fn()
        except Exception as error:
            self._record(stage, FAILED, start_time, error=type(error).__name__)
            raise
        self._record(stage, DONE, start_time, row_count=row_count)
        return row_count

    def entries(self) -> DataFrame:
        """Return the log entries, one row per attempt and stage reached."""
        reader = self.folder.spark.read.schema(RUN_LOG_SCHEMA).option(
            "mode", "DROPMALFORMED"
        )
        return reader.json(self.folder.path)

    def _record(
        self, stage: str, outcome: str, start_time: float, **details: int | str
    ) -> None:
        entry = {
            "attempt": self.attempt,
            "stage": stage,
            "outcome": outcome,
            "ended_at": datetime.now(UTC).isoformat(),
            "seconds": round(time.monotonic() - start_time, 3),
            **details,
        }
        self.folder.write_record(f"attempt-{self.attempt}-{stage}.json", entry)
        log.info("attempt %d: %s %s", self.attempt, stage, outcome)
