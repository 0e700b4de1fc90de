"""Detect anomalies by scoring time windows of each machine's signal against its own and its peers' baselines."""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.clock import to_micros, floor_to_multiple
from shopfloor.operators.registry import look_up, with_kind
from shopfloor.workspace import materialize


class AnomalyRule(NamedTuple):
    """A rule that compares a window feature (``trait``) with its baseline percentile (``usual``).

    A deviation of ``tolerance`` scores 1, and a negative tolerance detects values that are too low. For ``peak`` and
    ``trough`` the tolerance is a fraction of the baseline peak. For ``unrest`` (volatility) it is in log10 units.
    """

    trait: str
    usual: float
    tolerance: float


ANOMALY_RULES = {
    "running_hot": AnomalyRule("peak", usual=0.75, tolerance=0.15),
    "dropout": AnomalyRule("trough", usual=0.05, tolerance=-0.6),
    "erratic": AnomalyRule("unrest", usual=0.95, tolerance=1.5),
    "frozen": AnomalyRule("unrest", usual=0.1, tolerance=-1.5),
}

# A running_hot score this high is physically implausible, so it is reported as a sensor spike.
_SPIKE_SCORE = 3
_MIN_READINGS_FOR_VOLATILITY = 5
# The first baseline needs this many windows. It is recomputed each time the window count grows by the factor below.
_MIN_BASELINE_WINDOWS = 20
_BASELINE_GROWTH_FACTOR = 1.5


def score_anomalies(
    readings: DataFrame,
    machines: DataFrame,
    window_duration: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Return anomaly scores and the top-scoring ``symptom`` for each machine, unit and time window.

    A score is a feature's deviation from its baseline, in multiples of the rule's tolerance. ``own_score`` uses the
    machine's own baseline, and ``peer_score`` that of all machines with the same kind and unit. Baselines are
    percentiles, so they are robust to the faults being detected. ``score`` is a weighted average of the two, and
    ``is_anomalous`` is true when it is at least 1. The machine's own baseline has the larger weight because healthy
    machines differ; the peer baseline catches a machine that has always been faulty.

    Baselines use only earlier windows, so later readings never change a score. The first windows of a history have
    no baseline and score 0.
    """
    window_us = to_micros(window_duration)
    relative_stddev = F.stddev_pop("value") / F.greatest(
        F.avg(F.abs("value")), F.lit(1.0)
    )
    windows_df = readings.groupBy(
        floor_to_multiple(F.unix_micros("time"), window_us).alias("start_us"),
        "tag",
        "unit",
    ).agg(
        F.count("*").alias("readings"),
        F.max("value").alias("peak"),
        F.min("value").alias("trough"),
        F.when(
            F.count("*") >= _MIN_READINGS_FOR_VOLATILITY,
            F.log10(relative_stddev + 1e-9),
        ).alias("unrest"),
    )
    windows_df = materialize(with_kind(windows_df, machines))
    joined_df = windows_df
    for scope, keys in {"own": ["tag", "unit"], "peer": ["kind", "unit"]}.items():
        joined_df = look_up(
            joined_df,
            _compute_historical_baselines(windows_df, keys, scope),
            [*keys, "start_us"],
            "left",
        )

    own, peer = (
        {name: _excess_score(F.col(scope), name) for name in ANOMALY_RULES}
        for scope in ("own", "peer")
    )
    weighted = [
        F.struct((0.8 * own[n] + 0.2 * peer[n]).alias("score"), F.lit(n).alias("name"))
        for n in ANOMALY_RULES
    ]
    score = F.col("strongest.score")
    name = F.col("strongest.name")
    symptom = F.when((name == "running_hot") & (score >= _SPIKE_SCORE), "spike").when(
        score > 0, name
    )
    return joined_df.withColumn("strongest", F.greatest(*weighted)).select(
        "tag",
        "unit",
        F.timestamp_micros("start_us").alias("started_at"),
        F.timestamp_micros(F.col("start_us") + window_us).alias("ended_at"),
        "readings",
        F.greatest(*own.values()).alias("own_score"),
        F.greatest(*peer.values()).alias("peer_score"),
        score.alias("score"),
        symptom.alias("symptom"),
        (score >= 1).alias("is_anomalous"),
    )


def _compute_historical_baselines(
    windows_df: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    """For each group and ``start_us``, compute percentiles over all windows before the latest baseline update.

    The ``lesson`` column is the baseline version. Updates are spaced geometrically, so each window contributes to
    three versions on average.
    """
    prior_count = F.row_number().over(Window.partitionBy(*keys).orderBy("start_us")) - 1
    version = F.greatest(
        F.floor(F.log(_BASELINE_GROWTH_FACTOR, prior_count / _MIN_BASELINE_WINDOWS)),
        F.lit(-1),
    )
    versions_df = (
        windows_df.select(*keys, "start_us").distinct().withColumn("lesson", version)
    )
    versions_df = materialize(
        versions_df.withColumn(
            "last_lesson", F.max("lesson").over(Window.partitionBy(*keys))
        )
    )
    percentiles = [
        F.percentile(_round_feature(r.trait), r.usual).alias(name)
        for name, r in ANOMALY_RULES.items()
    ]
    baselines_df = (
        look_up(
            windows_df, versions_df.filter("lesson < last_lesson"), [*keys, "start_us"]
        )
        .withColumn("lesson", F.explode(F.sequence(F.col("lesson") + 1, "last_lesson")))
        .groupBy(*keys, "lesson")
        .agg(F.struct(*percentiles).alias(output_col))
    )
    return versions_df.join(baselines_df, [*keys, "lesson"]).select(
        *keys, "start_us", output_col
    )


def _round_feature(feature: str) -> Column:
    """Round a feature to three significant digits to bound the distinct values an exact percentile keeps in memory."""
    step = F.pow(10, F.floor(F.log10(F.greatest(F.abs(feature), F.lit(0.1)))) - 2)
    return F.rint(F.col(feature) / step) * step


def _excess_score(baseline: Column, rule_name: str) -> Column:
    feature, _, tolerance = ANOMALY_RULES[rule_name]
    scale = (
        F.lit(1.0)
        if feature == "unrest"
        else F.greatest(F.abs(baseline["running_hot"]), F.lit(1.0))
    )
    return F.greatest(
        (F.col(feature) - baseline[rule_name]) / scale / tolerance, F.lit(0.0)
    )
