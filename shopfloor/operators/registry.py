"""Look up machine attributes, such as site and production line, by exact tag match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.clock import is_known_zone

UNKNOWN_KIND = "unknown"


def look_up(
    rows: DataFrame,
    lookup_table: DataFrame,
    keys: Sequence[str] = ("tag",),
    how: str = "inner",
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table with one row per key.

    The lookup table grows with the fleet, so there is no broadcast hint. Spark broadcasts it while it is under
    the session's broadcast threshold, and otherwise shuffles both sides and splits skewed partitions. Spark skips
    that skew handling if a later step could reuse the shuffle; joining on a synthetic key prevents such reuse.
    """
    join_key = F.struct(*keys)
    return (
        rows.withColumn("_key", join_key)
        .join(lookup_table.withColumn("_key", join_key).drop(*keys), "_key", how)
        .drop("_key")
    )


def with_zone(rows: DataFrame, machines: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the ``time_zone`` of the machine's site, defaulting to UTC if the machine, site or zone is unknown."""
    machine_zones = machines.join(
        sites.filter(is_known_zone(F.col("time_zone"))), "site_id"
    )
    return look_up(rows, machine_zones.select("tag", "time_zone"), how="left").fillna(
        {"time_zone": "UTC"}
    )


def with_kind(rows: DataFrame, machines: DataFrame) -> DataFrame:
    """Add the machine's ``kind``, defaulting to ``UNKNOWN_KIND`` if the registry has none."""
    return look_up(rows, machines.select("tag", "kind"), how="left").fillna(
        {"kind": UNKNOWN_KIND}
    )


def join_production_lines(rows: DataFrame, machines: DataFrame) -> DataFrame:
    """Add ``line_id``, keeping only rows for machines that belong to a production line."""
    return look_up(
        rows, machines.select("tag", "line_id").filter(F.col("line_id").isNotNull())
    )
