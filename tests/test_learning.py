"""Tests for the ML jobs: label correctness, holdout quality, data leakage and insufficient training data."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopfloor.functions.clock import timestamp_literal, minute_bucket
from shopfloor.learning.anomalies import score_anomalies
from shopfloor.learning.clusters import cluster_machines
from shopfloor.learning.forecast import backtest_forecast
from shopfloor.learning.stop_reasons import backtest_stop_reasons
from shopfloor.learning.stop_risk import backtest_stop_risk
from shopfloor.operators.episodes import build_episodes, build_state_spans
from shopfloor.sources.tables import read_table
from tests.builders import (
    DAY,
    at,
    readings,
    collect_rows,
    make_readings,
    collect_sorted_rows,
    table,
)


def test_stop_risk_is_constant_when_training_data_has_no_stops(spark, tmp_path):
    history = make_readings(
        *[(second, 50 + second % 7) for second in range(0, 900, 10)],
        (900, 25),
        (910, 25),
    )
    predictions = collect_rows(
        backtest_stop_risk(readings(spark, history), str(tmp_path), at(600)),
        "stops_soon",
        "risk",
    )
    assert set(predictions) == {(False, 0.0), (True, 0.0)}


def test_forecast_excludes_target_day(spark):
    spans_df = build_state_spans(
        readings(
            spark, make_readings((0, 55), (10, 55), (3 * DAY, 25), (3 * DAY + 10, 25))
        )
    )
    assert collect_rows(backtest_forecast(spans_df, at(0).date())) == [
        ("M1", at(3 * DAY).date(), 0, 100, 100)
    ]


def test_forecast_uses_all_prior_days(spark):
    points = [
        (day * DAY + second, 25 if day < 39 else 55)
        for day in range(100)
        for second in (0, 10)
    ]
    forecast_df = backtest_forecast(
        build_state_spans(readings(spark, make_readings(*points))),
        at(99 * DAY).date(),
        decays=[1.0],
    )
    assert collect_rows(forecast_df, "forecast_percent") == [
        (pytest.approx(100 * 60 / 99),)
    ]


def test_identical_machines_form_single_persisted_cluster(spark, tmp_path):
    rows = [
        row
        for tag in "abc"
        for row in make_readings((0, 55), (10, 25), (30, 25), tag=tag)
    ]
    clustered_df = cluster_machines(
        build_episodes(readings(spark, rows)), f"{tmp_path}/centers"
    )
    assert collect_rows(clustered_df, "cluster") == [(0,)] * 3
    assert collect_rows(spark.read.parquet(f"{tmp_path}/centers")) == [
        pytest.approx((0, 3, 100 / 3, 120))
    ]


def test_reason_prediction_is_case_insensitive_and_ignores_own_label(spark, tmp_path):
    # Synthetic remarks.
    notes = [
        (-9, " JAM ", "belt stuck"),
        (-8, "jam", "stuck"),
        (-7, "overheat", "fumaça quente"),
    ]
    notes += [(0, "jam", "FUMAÇA!"), (-6, "", "Stuck"), (-5, None, None)]
    rows = [
        (n, "M1", at(second), None, reason, None, remark)
        for n, (second, reason, remark) in enumerate(notes)
    ]
    predictions_df = backtest_stop_reasons(
        table(spark, "downtime_notes", rows), f"{tmp_path}/model", at(0)
    )
    assert collect_sorted_rows(predictions_df) == [
        (3, "jam", "overheat"),
        (4, None, "jam"),
        (5, None, "jam"),
    ]


def test_term_seen_once_with_rare_label_does_not_exclude_likelier_labels(
    strained_spark, tmp_path
):
    # Synthetic reasons and remarks; "jma" is a deliberate typo.
    labeled_notes = [(-9, "jam", False, "")] * 300 + [(-9, "cleaning", True, "")] * 200
    labeled_notes += [
        (-9, "jma", None, "belt " + " ".join(f"word{n}" for n in range(5)))
    ]
    unlabeled_notes = [
        (9, None, False, "belt"),
        (9, None, True, "belt"),
        (9, None, None, "belt word1"),
        (9, None, True, "new"),
    ]
    rows = [
        (n, "M1", at(second), None, *rest)
        for n, (second, *rest) in enumerate(unlabeled_notes + labeled_notes)
    ]
    predictions_df = backtest_stop_reasons(
        table(strained_spark, "downtime_notes", rows), f"{tmp_path}/model", at(0)
    )
    assert [row[-1] for row in collect_sorted_rows(predictions_df)] == [
        "jam",
        "cleaning",
        "jma",
        "cleaning",
    ]


def test_reason_model_stays_sparse_with_high_label_cardinality(spark, tmp_path):
    # Synthetic data: each training note has a unique reason and remark.
    rows = [
        (n, "M1", at(-9), None, f"reason {n}", None, f"word{n}") for n in range(5000)
    ]
    rows.append((-1, "M1", at(9), None, None, None, "word4321"))
    predictions_df = backtest_stop_reasons(
        table(spark, "downtime_notes", rows), f"{tmp_path}/model", at(0)
    )
    assert collect_rows(predictions_df) == [(-1, None, "reason 4321")]
    assert spark.read.parquet(f"{tmp_path}/model/terms").count() == 3 * 5000


def generate_duty_cycles(tag, rng, faults=None):
    """Generate two hours of readings in 20-minute cycles: idle, warm up, run, cool down.

    ``faults`` maps a minute index to a function applied to that minute's values.
    """
    points = []
    for second in range(0, 7200, 5):
        value = np.interp(
            second % 1200, [0, 300, 360, 1020, 1080], [25, 25, 60, 60, 25]
        ) + rng.gauss(0, 0.3)
        points.append((second, (faults or {}).get(second // 60, float)(value)))
    return make_readings(*points, tag=tag)


@pytest.fixture(scope="module")
def faulty_fleet(spark):
    rng = random.Random(8)
    faults_by_tag = {
        "hot": dict.fromkeys(range(30, 36), lambda value: value + 15),
        "frozen": dict.fromkeys([50, 51], lambda _: 60.0),
        "spiking": {70: lambda _: 3276.7},
        "dropping": {90: lambda _: -999.0},
        "healthy": {},
    }
    rows = [
        row
        for tag, faults in faults_by_tag.items()
        for row in generate_duty_cycles(tag, rng, faults)
    ]
    return readings(spark, rows), table(
        spark, "machines", [(tag, 1, 1, "press", None, None) for tag in faults_by_tag]
    )


def test_flags_only_injected_faults_as_anomalous(faulty_fleet):
    anomalies = collect_sorted_rows(
        score_anomalies(*faulty_fleet).filter("is_anomalous"),
        "tag",
        "started_at",
        "symptom",
    )
    assert anomalies == [
        ("dropping", at(90 * 60), "dropout"),
        *[("frozen", at(minute * 60), "frozen") for minute in (50, 51)],
        *[("hot", at(minute * 60), "running_hot") for minute in range(30, 36)],
        ("spiking", at(70 * 60), "spike"),
    ]


def test_future_readings_do_not_affect_earlier_scores(faulty_fleet):
    history_df, machines_df = faulty_fleet
    cutoff = timestamp_literal(at(55 * 60))
    modified_df = history_df.withColumn(
        "value", F.when(F.col("time") >= cutoff, 500.0).otherwise(F.col("value"))
    )
    baseline_scores, modified_scores, truncated_scores = (
        collect_sorted_rows(
            score_anomalies(df, machines_df).filter(F.col("ended_at") <= cutoff)
        )
        for df in (history_df, modified_df, history_df.filter(F.col("time") < cutoff))
    )
    assert len(baseline_scores) == 5 * 55
    assert [row[:5] + row[8:] for row in baseline_scores] == [
        row[:5] + row[8:] for row in modified_scores
    ]
    for scores in (modified_scores, truncated_scores):
        assert np.array([row[5:8] for row in scores]) == pytest.approx(
            np.array([row[5:8] for row in baseline_scores])
        )
