"""Tests for extraction from an embedded, in-process database and from files."""

import uuid

import pytest

from shopfloor.functions.clock import timestamp_literal
from shopfloor.model import READING_COLUMNS
from shopfloor.sources.spool import parse_spool, read_spool_files
from shopfloor.sources.tables import SourceError, validate_not_null, read_source_files
from tests.builders import (
    DAY,
    at,
    readings,
    collect_rows,
    make_readings,
    collect_sorted_rows,
    table,
)

ROWS = sorted(
    make_readings(*[(n * DAY + 0.000001, n + 0.25) for n in range(20)], (0, 1), (0, 1))
    + make_readings((5, -999), tag="", unit="")
    + make_readings((5, 1), tag="it's Ç ", unit="c ")
)


def test_read_source_files_reports_all_schema_mismatches_and_missing_files(
    spark, tmp_path
):
    readings(spark, ROWS).drop("unit").write.parquet(str(tmp_path / "export"))
    with pytest.raises(
        SourceError, match=r"value is double, not decimal\(18,6\); unit is missing"
    ):
        read_source_files(spark, str(tmp_path / "export"))
    with pytest.raises(SourceError, match="no readable Parquet files"):
        read_source_files(spark, str(tmp_path / "absent"))


def test_rejects_nulls_in_required_columns(spark):
    with pytest.raises(SourceError, match=r"tag \(1 rows\), value \(2 rows\)"):
        validate_not_null(
            readings(spark, [(at(0), None, None, "C"), (at(0), "M1", None, "C")]),
            READING_COLUMNS,
        )


def test_parse_spool_reports_first_validation_error_per_line(spark):
    # Synthetic lines; all but the first are intentionally invalid.
    expected_by_line = {
        "2026-06-08T09:00:00.5-03:00; M1;-1.5;": ("ok", at(0.5), " M1", -1.5, ""),
        "": ("blank",),
        "time;tag;value;unit": ("header",),
        "2026-06-08T12:00:00Z;M1;55": ("bad_fields",),
        "2026-06-31T12:00:00Z;;NaN;C": ("bad_time",),
        "2026-06-08T12:00:00Z;;NaN;C": ("bad_tag",),
        "2026-06-08T12:00:00Z;M1;55,5;C": ("bad_value",),
    }
    parsed_df = parse_spool(
        table(
            spark,
            "spool_lines",
            [(n, "file", text) for n, text in enumerate(expected_by_line)],
        )
    )
    expected = [
        outcome + (None,) * (5 - len(outcome)) for outcome in expected_by_line.values()
    ]
    assert (
        collect_rows(parsed_df.orderBy("spool_id"), "outcome", *READING_COLUMNS)
        == expected
    )


def test_spool_lines_are_numbered_in_order_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "1.txt").write_text(
        "".join(f"{number}\n" for number in range(1, 400))
    )
    (tmp_path / "b.txt").write_text("400\r\n401")
    lines = collect_sorted_rows(
        read_spool_files(session, str(tmp_path)), "spool_id", "raw_text"
    )
    assert lines == [(number, str(number)) for number in range(1, 402)]
