"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from shopfloor.sources.tables import TABLE_SCHEMAS, table_path


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            if Path(table_path(data_dir, name)).exists():
                connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    assert_same_rows(result_df.toArrow(), run_sql(data_dir, sql))


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        left, right = actual[field.name], expected[field.name]
        if left.equals(right):
            continue
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-13, atol=1e-9, equal_nan=True
            )
            matches &= left.is_null().to_numpy() == right.is_null().to_numpy()
        else:
            matches = np.array(
                [a == b for a, b in zip(left.to_pylist(), right.to_pylist())]
            )
        row_index = int(np.argmin(matches))
        assert (
            matches.all()
        ), f"{field.name}: {actual.slice(row_index, 1).to_pylist()} != {expected.slice(row_index, 1).to_pylist()}"


class ParityRunner:
    """Run a test module's (query, sql, scenario) cases concurrently, since small jobs leave cores idle."""

    SCENARIOS = {
        "small": ("spark", "small_plant"),
        "awkward": ("strained_spark", "awkward_plant"),
        "empty": ("spark", "empty_plant"),
    }

    def __init__(self, request: pytest.FixtureRequest):
        self._pool = ThreadPoolExecutor(max_workers=6)
        self._outcomes = {}
        for item in request.session.items:
            if (
                item.module is request.module
                and request.fixturename in item.fixturenames
            ):
                params = item.callspec.params
                spark, data_dir = map(
                    request.getfixturevalue, self.SCENARIOS[params["scenario"]]
                )
                self._outcomes[item] = self._pool.submit(
                    self._compare, params["query"], params["sql"], spark, data_dir
                )

    def check(self, item: pytest.Item) -> None:
        self._outcomes[item].result()

    def close(self) -> None:
        self._pool.shutdown(cancel_futures=True)

    @staticmethod
    def _compare(
        query: Callable[[SparkSession, str], DataFrame],
        sql: str,
        spark: SparkSession,
        data_dir: str,
    ) -> None:
        assert_matches_sql(query(spark, data_dir), data_dir, sql)
