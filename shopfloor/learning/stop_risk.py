"""Predict the probability that a running machine stops within the next minute, based on its recent signal."""

import logging
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.functions.clock import (
    MINUTE,
    to_micros,
    floor_to_multiple,
    timestamp_literal,
)
from shopfloor.functions.rules import classify_span_state
from shopfloor.model import DEFAULT_THRESHOLDS, RUNNING, STOPPED, Thresholds
from shopfloor.operators.registry import look_up
from shopfloor.operators.timeline import Timeline, interval_length_us
from shopfloor.sources.folder import Folder
from shopfloor.workspace import materialize

HORIZON_US = MINUTE

# Pseudo-count used to smooth each machine's stop rate towards the fleet-wide rate.
_PRIOR_EXAMPLES = 20
_RISK_BUCKETS = 10_000

log = logging.getLogger(__name__)


def build_stop_examples(
    readings: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build one example per running span: ``value``, the previous minute's ``recent_mean``, and ``stops_soon``.

    The ``stops_soon`` label is null (censored) if a gap or the end of the data cuts the run off within the minute.
    """
    state = F.when(
        F.col("end_us").isNotNull(),
        classify_span_state(F.col("value"), interval_length_us(), thresholds),
    )
    points_df = materialize(
        Timeline(readings.select("tag", "time", "value"))
        .points()
        .select("tag", "start_us", "value", state.alias("state"))
    ).withColumn("minute", floor_to_multiple("start_us", HORIZON_US))

    # A point's features look back to the previous minute, and its label looks no further than the next minute.
    minute = F.col("minute")
    end_aggs = {
        "run_ends_us": F.min(
            F.when(~F.col("state").eqNullSafe(RUNNING), F.col("start_us"))
        ),
        "stops_us": F.min(F.when(F.col("state") == STOPPED, F.col("start_us"))),
    }
    minutes_df = points_df.groupBy("minute", "tag").agg(
        F.avg("value").alias("mean"), *[e.alias(n) for n, e in end_aggs.items()]
    )
    tag_window = Window.partitionBy("tag").orderBy("minute")
    is_consecutive = F.lag("minute").over(tag_window) == minute - HORIZON_US
    context_df = minutes_df.select(
        "minute",
        "tag",
        F.when(is_consecutive, F.lag("mean").over(tag_window)).alias("recent_mean"),
        *[F.lead(name).over(tag_window).alias(name) for name in end_aggs],
    )
    lookahead_window = Window.partitionBy("minute", "tag").orderBy(F.desc("start_us"))
    ends_soon = F.col("run_ends_us") <= F.col("start_us") + HORIZON_US
    stops_soon = F.when(
        ends_soon, F.when(F.col("run_ends_us") == F.col("stops_us"), True)
    ).otherwise(False)
    return (
        points_df.join(context_df, ["minute", "tag"])
        .withColumns(
            {
                name: F.coalesce(agg.over(lookahead_window), name)
                for name, agg in end_aggs.items()
            }
        )
        .filter(F.col("state") == RUNNING)
        .withColumns({"time": F.timestamp_micros("start_us"), "stops_soon": stops_soon})
        .select("tag", "time", "value", "recent_mean", "stops_soon")
    )


class StopRiskModel:
    """A persisted logistic regression on bucketed signal features, with a profile for each machine.

    Examples with identical buckets are pre-aggregated into counts, so the model is fitted on a small weighted table
    regardless of the length of the history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ):
        self.folder = Folder(spark, path)
        self.thresholds = thresholds

    def train(self, examples: DataFrame) -> None:
        """Fit on labeled rows from ``build_stop_examples`` and save the model. Each run needs a new directory."""
        label = F.col("stops_soon").cast("double")
        profiles_df = examples.groupBy("tag").agg(
            F.count("*").alias("examples"),
            F.sum(label).alias("stops"),
            F.percentile_approx("value", 0.5, 200).alias("usual_value"),
        )
        profiles_df.write.parquet(f"{self.folder.path}/machines")
        base_rate = (
            self._profiles()
            .agg(F.try_divide(F.sum("stops"), F.sum("examples")))
            .first()[0]
            or 0.0
        )
        if 0 < base_rate < 1:
            features = self._steps(base_rate)
            grouped = self._profiled(examples).groupBy(
                *[c.alias(n) for n, c in features.items()], label.alias("label")
            )
            train_df = _hash_features(materialize(grouped.count()), list(features))
            estimator = LogisticRegression(weightCol="count", regParam=1e-4, maxIter=25)
            estimator.fit(train_df).save(f"{self.folder.path}/regression")
        self.folder.write_record("model.json", {"base_rate": base_rate})

    def score(self, examples: DataFrame) -> DataFrame:
        """Add a ``risk`` column using the saved model. It is constant if the training data had only one class."""
        base_rate = self.folder.read_record("model.json")["base_rate"]
        if not 0 < base_rate < 1:
            return examples.withColumn("risk", F.lit(base_rate))
        features = self._steps(base_rate)
        model = LogisticRegressionModel.load(f"{self.folder.path}/regression")
        scored_df = model.transform(
            _hash_features(
                self._profiled(examples).withColumns(features), list(features)
            )
        )
        return scored_df.select(
            *examples.columns, vector_to_array("probability")[1].alias("risk")
        )

    def _profiles(self) -> DataFrame:
        schema = "tag STRING, examples BIGINT, stops DOUBLE, usual_value DOUBLE"
        return self.folder.spark.read.schema(schema).parquet(
            f"{self.folder.path}/machines"
        )

    def _profiled(self, examples: DataFrame) -> DataFrame:
        return look_up(examples, self._profiles(), how="left")

    def _steps(self, base_rate: float) -> dict[str, Column]:
        value = F.col("value")
        stop_rate = (F.col("stops") + base_rate * _PRIOR_EXAMPLES) / (
            F.col("examples") + _PRIOR_EXAMPLES
        )
        return {
            "above_usual": _relative_bucket(value, F.col("usual_value")),
            "recently_above_usual": _relative_bucket(
                F.col("recent_mean"), F.col("usual_value")
            ),
            "rise": _relative_bucket(value, F.col("recent_mean")),
            "margin": _relative_bucket(
                value, F.lit(self.thresholds.running_above_value)
            ),
            "proneness": F.floor(F.sqrt(F.coalesce(stop_rate, F.lit(base_rate))) * 10),
        }


def backtest_stop_risk(
    readings: DataFrame,
    model_path: str,
    cutoff: datetime,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Train on the readings before ``cutoff``, and return the later labeled examples with their predicted risk."""
    examples = materialize(
        build_stop_examples(readings, thresholds).filter(
            F.col("stops_soon").isNotNull()
        )
    )
    # Avoid label leakage: a label looks ahead one minute plus one span, and that period must end before the cutoff.
    is_train = F.col("time") < timestamp_literal(
        to_micros(cutoff) - HORIZON_US - thresholds.gap_us
    )
    model = StopRiskModel(readings.sparkSession, model_path, thresholds)
    model.train(examples.filter(is_train))
    holdout_df = model.score(
        examples.filter(F.col("time") >= timestamp_literal(cutoff))
    )
    scored_df = materialize(holdout_df.select("tag", "time", "stops_soon", "risk"))
    log.info(
        "stop risk: area under the ROC curve from %s on is %s",
        cutoff,
        area_under_roc(scored_df),
    )
    return scored_df


def area_under_roc(scored_df: DataFrame) -> float | None:
    """Compute the ROC AUC with ``risk`` bucketed to four decimals. Return None unless both classes are present."""
    label = F.col("stops_soon")
    buckets_df = scored_df.groupBy(
        F.floor(F.col("risk") * _RISK_BUCKETS).alias("step")
    ).agg(
        F.count_if(label).cast("double").alias("stops"),
        F.count_if(~label).cast("double").alias("others"),
    )
    negatives_below = F.sum("others").over(Window.orderBy("step")) - F.col("others") / 2
    auc = F.try_divide(
        F.sum(F.col("stops") * F.col("outranked")), F.sum("stops") * F.sum("others")
    )
    return buckets_df.withColumn("outranked", negatives_below).agg(auc).first()[0]


def _relative_bucket(value: Column, baseline: Column) -> Column:
    """Bucket the relative change from ``baseline`` on a log scale starting at 1%. Return 99 if either input is null."""
    relative_change = F.try_divide(value - baseline, F.abs(baseline))
    bucket = F.signum(relative_change) * F.least(
        F.rint(F.log1p(F.abs(relative_change) * 50) * 2.5), F.lit(8)
    )
    return F.coalesce(bucket.try_cast("int"), F.lit(99))


def _hash_features(df: DataFrame, cols: list[str]) -> DataFrame:
    return FeatureHasher(
        inputCols=cols, categoricalCols=cols, numFeatures=4096, outputCol="features"
    ).transform(df)
