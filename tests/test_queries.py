"""Check each built-in query against its reference SQL on typical, edge-case and empty tables."""

import pytest

from shopfloor.queries import layers, steps
from tests.parity import ParityRunner, assert_matches_sql


@pytest.mark.parametrize("scenario", ParityRunner.SCENARIOS)
def test_compaction_preserves_rows_and_writes_one_file_per_small_partition(
    request, scenario
):
    spark, data_dir = map(request.getfixturevalue, ParityRunner.SCENARIOS[scenario])
    partition_stats_df = layers.compact_layer(spark, data_dir)
    assert_matches_sql(
        partition_stats_df.drop("files_before", "files_after"),
        data_dir,
        layers.COMPACTED_DATES_SQL,
    )
    assert partition_stats_df.filter("files_after != 1 OR files_before < 1").isEmpty()
