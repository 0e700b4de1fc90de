"""Machine reliability metrics: MTBF, MTTR and run survival. A data gap never counts as a failure."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.clock import SECOND, floor_to_multiple, micros_to_seconds
from shopfloor.functions.rules import sum_if
from shopfloor.model import RUNNING, STOPPED
from shopfloor.operators.cumulative import with_running_aggregates
from shopfloor.operators.registry import with_kind
from shopfloor.operators.timeline import interval_length_us

SURVIVAL_HORIZONS = (30, 60, 120, 300, 600, 1800)


def compute_mtbf_mttr(episodes: DataFrame) -> DataFrame:
    """Compute mean time between failures and mean time to repair per machine; each is null without such events."""
    is_running = F.col("state") == RUNNING
    is_stopped = F.col("state") == STOPPED
    totals = episodes.groupBy("tag").agg(
        micros_to_seconds(sum_if(is_running, interval_length_us())).alias(
            "running_seconds"
        ),
        micros_to_seconds(sum_if(is_stopped, interval_length_us())).alias(
            "stopped_seconds"
        ),
        F.count_if(is_running & (F.col("state_after") == STOPPED)).alias("failures"),
        F.count_if(is_stopped & (F.col("state_after") == RUNNING)).alias("repairs"),
    )
    return totals.withColumns(
        {
            "mtbf_seconds": F.try_divide("running_seconds", "failures"),
            "mttr_seconds": F.try_divide("stopped_seconds", "repairs"),
        }
    )


def estimate_run_survival(
    episodes: DataFrame,
    machines: DataFrame,
    horizons_seconds: Sequence[int] = SURVIVAL_HORIZONS,
) -> DataFrame:
    """Estimate the Kaplan-Meier probability, per machine kind, that a run survives each horizon after a restart.

    Only runs with an observed start are included. Runs ending in a gap or at the end of the data are right-censored.
    """
    runs = with_kind(
        episodes.filter(
            (F.col("state") == RUNNING) & (F.col("state_before") == STOPPED)
        ),
        machines,
    )
    # Exact durations beyond the largest horizon do not affect the result, so cap them to group them into one row.
    capped_duration_us = F.least(
        interval_length_us(), F.lit(max(horizons_seconds) * SECOND + 1)
    )
    duration_counts = runs.groupBy("kind", capped_duration_us.alias("lasted_us")).agg(
        F.count("*").alias("runs"),
        F.count_if(F.col("state_after") == STOPPED).alias("failed"),
    )
    life_table = with_running_aggregates(
        duration_counts.withColumn("longest_first", -F.col("lasted_us")),
        ["kind"],
        "longest_first",
        floor_to_multiple("longest_first", SECOND),
        sums={"lasting": F.col("runs")},
    )
    horizon_us = F.col("horizon_seconds").cast("long") * SECOND
    within_horizon = F.col("lasted_us") <= horizon_us
    return (
        life_table.withColumn(
            "horizon_seconds", F.explode(F.lit(list(horizons_seconds)))
        )
        .groupBy("kind", "horizon_seconds")
        .agg(
            sum_if(F.col("lasted_us") >= horizon_us, F.col("runs")).alias("at_risk"),
            sum_if(within_horizon, F.col("failed")).alias("failures"),
            F.product(
                F.when(
                    within_horizon, 1 - F.col("failed") / F.col("lasting")
                ).otherwise(1.0)
            ).alias("survival"),
        )
    )
