"""Forecast each machine's daily availability by exponential smoothing of its own observed days."""

import logging
from collections.abc import Iterator, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.periods import aggregate_observed_days
from shopfloor.workspace import materialize

# Candidate decay factors, applied to a day's weight once per newer observed day. 1 gives the unweighted mean.
DECAYS = (1.0, 0.9, 0.8, 0.7, 0.6, 0.5, 0.35, 0.2)

log = logging.getLogger(__name__)


def backtest_forecast(
    spans: DataFrame, first_test_date: date, decays: Sequence[float] = DECAYS
) -> DataFrame:
    """Forecast each observed day on or after ``first_test_date`` using all of the machine's earlier observed days.

    Selects the decay with the lowest fleet-wide mean absolute error before that date. The naive baseline forecast
    repeats the machine's last observed value.
    """
    # Collect each machine's history into one array. With one entry per day, its size is bounded by the date range.
    history = F.array_sort(
        F.collect_list(F.struct("date", F.col("percent").alias("actual")))
    )
    # A decay of 0 gives the naive forecast.
    smoothed = _prior_weighted_means(F.col("history.actual"), [*decays, 0.0])
    daily_df = materialize(
        aggregate_observed_days(spans)
        .groupBy("tag")
        .agg(history.alias("history"))
        .withColumn("forecasts", smoothed)
        .select(
            "tag",
            F.inline(
                F.slice(F.arrays_zip("history", "forecasts"), 2, F.size("history"))
            ),
        )
        .select("tag", "history.*", "forecasts")
    )
    is_test = F.col("date") >= first_test_date
    *forecasts, naive = (F.col("forecasts")[index] for index in range(len(decays) + 1))

    def mean_absolute_error(forecast: Column, condition: Column) -> Column:
        return F.avg(F.when(condition, F.abs(forecast - F.col("actual"))))

    mae = daily_df.agg(
        F.array(
            *[mean_absolute_error(forecast, ~is_test) for forecast in forecasts]
        ).alias("training"),
        F.array(
            *[mean_absolute_error(forecast, is_test) for forecast in forecasts]
        ).alias("test"),
        mean_absolute_error(naive, is_test).alias("naive"),
    ).first()
    best_idx = min(range(len(decays)), key=lambda index: mae.training[index] or 0.0)
    log.info(
        "forecast with decay %s: mean absolute error %s, naive %s",
        decays[best_idx],
        mae.test[best_idx],
        mae.naive,
    )
    return daily_df.filter(is_test).select(
        "tag",
        "date",
        F.col("actual").alias("actual_percent"),
        naive.alias("naive_percent"),
        F.least(forecasts[best_idx], F.lit(100.0)).alias("forecast_percent"),
    )


def _prior_weighted_means(series: Column, decays: Sequence[float]) -> Column:
    """For each array element and decay, compute the exponentially weighted mean of the preceding elements.

    The first element gets 0. This uses a UDF because Spark's array functions have no cumulative scan, and emulating
    one would take quadratic time in the array length.
    """

    def iter_weighted_means(values: list[float]) -> Iterator[np.ndarray]:
        weighted_sum = np.zeros(len(decays))
        total_weight = np.zeros(len(decays))
        for value in values:
            yield weighted_sum / np.maximum(total_weight, 1)
            weighted_sum = weighted_sum * decays + value
            total_weight = total_weight * decays + 1

    def smooth(batch: pa.Array) -> pa.Array:
        means = [list(iter_weighted_means(values)) for values in batch.to_pylist()]
        return pa.array(means, pa.list_(pa.list_(pa.float64())))

    return F.arrow_udf(smooth, "array<array<double>>")(series)
