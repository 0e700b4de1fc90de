"""Check exact statistics against ``Fraction``-based reference implementations, and sketches against error bounds."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction
from math import ceil, floor, sqrt
from statistics import mean, pvariance

import pyarrow.parquet as pq
import pytest

from shopfloor.queries import tuning
from shopfloor.sources.tables import table_path
from tests.builders import NOON, collect_rows, write_tables


def read_table_rows(data_dir, name):
    return [
        tuple(row.values())
        for row in pq.read_table(table_path(data_dir, name)).to_pylist()
    ]


def values_by_series(data_dir):
    grouped = defaultdict(list)
    for _, tag, value, unit in read_table_rows(data_dir, "sensor_readings"):
        grouped[tag, unit].append(Fraction(value))
    return grouped


@pytest.fixture(scope="module")
def knife_edge_plant(tmp_path_factory):
    """Write edge-case series whose values fall exactly on a threshold or limit, or exceed double precision."""
    rng = random.Random(5)
    large_value = Decimal("999999999999")
    values_by_tag = {
        "one value": [55],
        "constant": [55] * 7,
        "on the mean": [41, 42, 43],
        "exactly three deviations": [50.1] * 9 + [60.3],
        "trimmed to a constant": [-999] + [55] * 98 + [3276.7],
        "never settles": [41] * 60 + [42 + 6**n for n in range(9)],
        "huge": [large_value + Decimal(n**3) / 10**6 for n in range(25)] + [41],
        "huge and close": [large_value] * 30 + [large_value + Decimal("0.000001")] * 2,
        "slow to settle": [round(rng.expovariate(0.1), 1) for _ in range(1000)],
        "slow downwards": [round(90 - rng.expovariate(0.1), 1) for _ in range(1000)],
    }
    for i in range(200):
        values_by_tag[f"coarse {i}"] = rng.choices(
            [-3, 0, 41, 42, 43, 44, 47, 60], k=rng.choice([3, 5, 12, 230])
        )
    rows = [
        (NOON, tag, value, "C")
        for tag, values in values_by_tag.items()
        for value in values
    ]
    return write_tables(tmp_path_factory.mktemp("knife-edge"), sensor_readings=rows)


@pytest.fixture(
    params=["small_plant", "awkward_plant", "knife_edge_plant", "empty_plant"]
)
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_calibrated_thresholds_match_iterative_reference(spark, data_dir):
    expected = {}
    for key, values in values_by_series(data_dir).items():
        trim_count = len(values) // 100
        trimmed = sorted(values)[trim_count : len(values) - trim_count]
        if trimmed[0] == trimmed[-1]:
            continue
        threshold, low = mean(trimmed), None
        while low != (next_low := [value for value in trimmed if value <= threshold]):
            low, high = next_low, trimmed[len(next_low) :]
            threshold = (mean(low) + mean(high)) / 2
        stats = [
            len(trimmed),
            len(high),
            *map(float, (mean(low), mean(high), threshold)),
        ]
        expected[key] = pytest.approx(stats, rel=1e-13)
    actual = collect_rows(tuning.calibrate_value_thresholds(spark, data_dir))
    assert {(tag, unit): stats for tag, unit, *stats in actual} == expected


def test_running_baseline_matches_exact_sigma_clipping(spark, data_dir):
    expected = {}
    for key, values in values_by_series(data_dir).items():
        inliers = running_values = [value for value in values if value > 40]
        if not running_values:
            continue
        for _ in range(5):
            center, variance = mean(inliers), pvariance(inliers)
            inliers = [
                value for value in inliers if (value - center) ** 2 <= 9 * variance
            ]
        center = mean(inliers)
        high_outlier_count = sum(
            count
            for value, count in (Counter(running_values) - Counter(inliers)).items()
            if value > center
        )
        expected[key] = pytest.approx(
            [
                len(running_values),
                len(inliers),
                float(center),
                sqrt(pvariance(inliers)),
                high_outlier_count,
            ],
            rel=1e-13,
        )
    actual = collect_rows(tuning.running_baseline(spark, data_dir))
    assert {(tag, unit): stats for tag, unit, *stats in actual} == expected


def test_approximate_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    kind_by_tag = {
        machine[0]: machine[3] for machine in read_table_rows(data_dir, "machines")
    }
    groups = defaultdict(list)
    for (tag, unit), values in values_by_series(data_dir).items():
        groups[kind_by_tag.get(tag) or "unknown", unit] += map(float, values)
    actual = collect_rows(tuning.approx_threshold_profile(spark, data_dir))
    assert Counter(row[:2] for row in actual) == dict.fromkeys(groups, 7)
    for kind, unit, percentile, count, estimate in actual:
        values = sorted(groups[kind, unit])
        min_rank = max(floor(Fraction(percentile * 10 - 5, 1000) * count), 1)
        max_rank = min(ceil(Fraction(percentile * 10 + 5, 1000) * count), count)
        assert count == len(values)
        assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_coverage_estimates_are_within_five_percent(spark, data_dir):
    tag_minutes_by_day = defaultdict(list)
    for time, tag, _, _ in read_table_rows(data_dir, "sensor_readings"):
        tag_minutes_by_day[time.date()].append(
            (tag, time.replace(second=0, microsecond=0))
        )
    actual = collect_rows(tuning.approx_collection_coverage(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(tag_minutes_by_day)
    for day, count, *estimates in actual:
        trailing_week_tags = {
            tag
            for days_ago in range(7)
            for tag, _ in tag_minutes_by_day.get(day - timedelta(days=days_ago), [])
        }
        assert count == len(tag_minutes_by_day[day])
        assert estimates == pytest.approx(
            [
                len(dict(tag_minutes_by_day[day])),
                len(set(tag_minutes_by_day[day])),
                len(trailing_week_tags),
            ],
            rel=0.05,
        )


def test_finds_frequent_tags_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    counts = {"flood": 9000, "": 620, "just under": 290} | {
        f"quiet {n}": 1 + n % 3 for n in range(10_000)
    }
    rows = [(NOON, tag, 1, "C") for tag in Counter(counts).elements()]
    random.Random(6).shuffle(rows)
    actual = collect_rows(
        tuning.approx_busiest_tags(spark, write_tables(tmp_path, sensor_readings=rows))
    )
    assert {tag for _, tag, _, _ in actual} == {"flood", ""}
    for _, tag, total, estimate in actual:
        assert total == len(rows)
        assert abs(estimate - counts[tag]) <= total / 100
