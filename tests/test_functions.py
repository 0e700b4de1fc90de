import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from shopfloor.functions import clock, rules
from shopfloor.model import Thresholds
from tests.builders import make_arrow_table, collect_rows


def evaluate_expression(spark, data_type, values, expression):
    df = spark.createDataFrame(
        make_arrow_table(f"x {data_type}", [(value,) for value in values])
    )
    return [row[0] for row in collect_rows(df.select(expression(F.col("x"))))]


def test_status_is_running_only_strictly_above_threshold(spark):
    statuses = evaluate_expression(
        spark,
        "DOUBLE",
        [55, 24, 40, None, float("nan")],
        lambda x: rules.status_of(x, 40),
    )
    assert statuses == ["running", "stopped", "stopped", "stopped", "running"]


def test_interval_is_gap_only_strictly_above_threshold(spark):
    flags = evaluate_expression(
        spark, "DOUBLE", [299, 13, 30, 30.000001, None], lambda x: rules.is_gap(x, 30)
    )
    assert flags == [True, False, False, True, False]


def test_availability_divides_before_scaling_and_is_zero_without_observed_time(spark):
    percents = evaluate_expression(
        spark, "DOUBLE", [20, 0], lambda x: rules.availability_percent(x, x / 2)
    )
    assert percents == [20 / 30 * 100, 0.0]


@pytest.mark.parametrize(
    "settings",
    [{"gap_seconds": 0}, {"gap_seconds": -1}, {"running_above_value": float("nan")}],
)
def test_rejects_invalid_thresholds(settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        Thresholds(**settings)


def test_elapsed_seconds_ignores_dst_transition_in_session_time_zone(strained_spark):
    start_time = clock.timestamp_literal(datetime(2026, 3, 8, 6, 59, 55))
    end_times = [datetime(2026, 3, 8, 7, 0, 5, 1, tzinfo=UTC), None]
    assert evaluate_expression(
        strained_spark,
        "TIMESTAMP",
        end_times,
        lambda x: clock.elapsed_seconds(start_time, x),
    ) == [10.000001, None]


@pytest.mark.parametrize(
    ("time", "zone", "expected"),
    [
        ("2026-06-09T01:00Z", "UTC", date(2026, 6, 9)),
        ("2026-06-09T01:00Z", "America/Sao_Paulo", date(2026, 6, 8)),
        ("2026-11-01T06:30Z", "America/Mexico_City", date(2026, 11, 1)),
        ("1969-12-31T23:59:59.999999Z", "UTC", date(1969, 12, 31)),
        ("9999-12-30T23:59:59.999999Z", "UTC", date(9999, 12, 30)),
    ],
)
def test_calendar_date_uses_given_zone_instead_of_session_time_zone(
    strained_spark, time, zone, expected
):
    times = [datetime.fromisoformat(time)]
    assert evaluate_expression(
        strained_spark, "TIMESTAMP", times, lambda x: clock.calendar_date(x, zone)
    ) == [expected]


def test_minute_bucket_floors_timestamps_before_and_after_epoch(spark):
    times = [
        datetime(1969, 12, 31, 23, 59, 30, tzinfo=UTC),
        datetime(2026, 1, 1, 0, 1, tzinfo=UTC),
    ]
    assert evaluate_expression(spark, "TIMESTAMP", times, clock.minute_bucket) == [
        time.replace(second=0) for time in times
    ]


def test_is_known_zone_accepts_only_valid_time_zone_names(spark):
    names = [
        "Asia/Kolkata",
        "UTC",
        "Etc/GMT+3",
        "America/Port-au-Prince",
        "Mars/Olympus",
        "",
        " UTC",
        "utc",
    ]
    assert (
        evaluate_expression(spark, "STRING", names, clock.is_known_zone)
        == [True] * 4 + [False] * 4
    )
